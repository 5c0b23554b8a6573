-- uses: listing_window_prices
WITH closes AS (
    SELECT
        issue_seq,
        series,
        count(*) AS record_count,
        min(trade_date) AS day_date,
        list(trade_date ORDER BY trade_date, price_seq)[least(count(*), 5)] AS week_date,
        list(close_price ORDER BY trade_date, price_seq)[1] AS day_close,
        list(close_price ORDER BY trade_date, price_seq)[least(count(*), 5)] AS week_close
    FROM listing_window_prices
    GROUP BY issue_seq, series
)
SELECT
    c.*,
    (c.day_close - o.issue_price) / nullif(o.issue_price, 0) * 100 AS day_gain,
    (c.week_close - o.issue_price) / nullif(o.issue_price, 0) * 100 AS week_gain
FROM closes c
JOIN offerings o ON o.issue_seq = c.issue_seq
