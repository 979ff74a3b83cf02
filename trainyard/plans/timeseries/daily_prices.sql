WITH days AS (
    SELECT DISTINCT
        ticker,
        trade_date,
        [p FOR p IN [open_price, high_price, low_price, close_price] IF isfinite(p)] AS quotes
    FROM stock_prices
)
SELECT
    ticker,
    trade_date,
    list_reduce(quotes, lambda total, quote: total + quote) / len(quotes) AS price,
    if(
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC)
            <= (3 * count(*) OVER (PARTITION BY ticker) + 9) // 10,
        'test',
        'train'
    ) AS split
FROM days
WHERE len(quotes) > 0
