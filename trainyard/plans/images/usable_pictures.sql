SELECT *
FROM images
WHERE channels IN (1, 3) AND height >= 4 AND width >= 4
    AND len(pixels) = height::HUGEINT * width * channels
    AND len([value FOR value IN pixels IF value BETWEEN 0 AND 255]) = len(pixels)
