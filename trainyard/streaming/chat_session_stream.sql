SELECT
    conv_id,
    bool_or(has_ended) AS closed,
    min(turn) FILTER (has_ended) AS exit_turn,
    (count(*) FILTER (NOT has_ended))::INTEGER AS n_messages,
    coalesce(list({'role': role, 'text': text} ORDER BY message_no) FILTER (NOT has_ended), [])
        AS history
FROM {{numbered_messages}}
GROUP BY conv_id
