WITH pairs AS (
    SELECT ticker, split, price, lag(price) OVER days AS previous
    FROM {{daily_prices}}
    WINDOW days AS (PARTITION BY ticker, split ORDER BY trade_date)
    QUALIFY previous IS NOT NULL AND lead(price) OVER days IS NOT NULL
),
fits AS (
    SELECT ticker, regr_slope(price, previous) AS slope, regr_intercept(price, previous) AS intercept
    FROM pairs
    WHERE split = 'train'
    GROUP BY ticker
    HAVING max(previous) - min(previous) > 0.000001
)
SELECT
    ticker,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    slope,
    intercept,
    sqrt(avg((slope * previous + intercept - price) ^ 2) FILTER (split = 'test')) AS test_rmse
FROM pairs JOIN fits USING (ticker)
GROUP BY ticker, slope, intercept
