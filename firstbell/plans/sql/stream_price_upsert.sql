SELECT
    symbol, series, trade_date,
    arg_max(p.close_price, p.price_seq) FILTER (NOT isnan(p.close_price)) AS close_price,
    max(p.price_seq) FILTER (NOT isnan(p.close_price)) AS price_seq
FROM prices p
WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, series, trade_date
