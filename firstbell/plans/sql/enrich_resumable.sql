-- uses: offerings_without_nan, pending_offerings, price_records
WITH answers AS (
    SELECT
        payload_id, symbol, series, from_date,
        list(close_price ORDER BY trade_date, record_pos)[1] AS day_close,
        list(close_price ORDER BY trade_date, record_pos)[least(count(*), 5)] AS week_close
    FROM price_records
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
),
chosen AS (
    SELECT o.issue_seq, a.day_close, a.week_close
    FROM pending_offerings o
    JOIN answers a ON a.symbol = o.symbol AND a.from_date = o.listing_date
    WHERE a.series = 'EQ' OR (a.series = 'SM' AND o.security_type = 'SME')
    QUALIFY row_number() OVER (PARTITION BY o.issue_seq ORDER BY a.series = 'EQ', a.payload_id) = 1
)
SELECT
    o.issue_seq,
    o.symbol,
    coalesce(c.day_close, o.day_close) AS day_close,
    coalesce(c.week_close, o.week_close) AS week_close,
    coalesce((c.day_close - o.issue_price) / nullif(o.issue_price, 0) * 100, o.day_gain) AS day_gain,
    coalesce((c.week_close - o.issue_price) / nullif(o.issue_price, 0) * 100, o.week_gain) AS week_gain
FROM offerings_without_nan o
LEFT JOIN chosen c ON c.issue_seq = o.issue_seq
