SELECT
    request_id,
    route,
    avg(latency_ms) OVER (arrivals ROWS 29 PRECEDING) AS trailing_mean,
    avg(latency_ms) OVER (arrivals ROWS UNBOUNDED PRECEDING) AS running_mean
FROM (SELECT DISTINCT * FROM api_requests WHERE isfinite(latency_ms))
WINDOW arrivals AS (PARTITION BY route ORDER BY received_at, request_id)
