SELECT *, split || '/' || file_path AS new_path
FROM (
    SELECT
        file_path,
        split_part(file_path, '/', 1) AS label,
        (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS class_id,
        if(
            row_number() OVER (PARTITION BY label ORDER BY file_path)
                <= round(0.8 * count(*) OVER (PARTITION BY label)),
            'train',
            'val'
        ) AS split
    FROM images
    WHERE contains(file_path, '/')
)
