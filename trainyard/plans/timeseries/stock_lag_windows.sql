WITH ranged AS (
    SELECT
        *,
        min(price) FILTER (split = 'train') OVER (PARTITION BY ticker) AS low,
        max(price) FILTER (split = 'train') OVER (PARTITION BY ticker) AS high
    FROM {{daily_prices}}
),
scaled AS (SELECT *, (price - low) / if(high = low, 1, high - low) AS target FROM ranged),
windows AS (
    SELECT *, list(target) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier
    FROM scaled
    WINDOW days AS (PARTITION BY ticker, split ORDER BY trade_date)
    QUALIFY lead(trade_date) OVER days IS NOT NULL
)
SELECT ticker, steps, trade_date, split, earlier[-steps:] AS lags, target
FROM (SELECT *, unnest([1, 5]) AS steps FROM windows)
WHERE len(earlier) >= steps
