-- uses: equity_offerings
WITH chosen AS (
    SELECT o.issue_seq, o.symbol, o.security_type, o.listing_date, max(p.series) AS series
    FROM equity_offerings o
    JOIN prices p ON p.symbol = o.symbol AND p.trade_date BETWEEN o.listing_date AND o.listing_date + 15
    WHERE p.series = 'EQ' OR (p.series = 'SM' AND o.security_type = 'SME')
    GROUP BY ALL
),
closes AS (
    SELECT symbol, series, trade_date, arg_max(close_price, price_seq) AS close_price
    FROM prices WHERE isfinite(close_price) AND close_price > 0
    GROUP BY ALL
),
days AS (
    SELECT
        if(security_type = 'EQ', 'Mainboard (EQ)', 'SME') AS board, (row_number() OVER path)::INT AS day_no,
        close_price, first_value(close_price) OVER path AS first_close
    FROM chosen JOIN closes USING (symbol, series)
    WHERE trade_date >= listing_date
    WINDOW path AS (PARTITION BY issue_seq ORDER BY trade_date)
)
SELECT
    board, day_no, count(*) AS offering_count,
    avg(100 * close_price / first_close) AS mean_value,
    median(100 * close_price / first_close) AS median_value,
    100 * avg((close_price > first_close)::INT) AS better_pct
FROM days
GROUP BY ALL
