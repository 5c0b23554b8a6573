-- uses: labelled_offerings
WITH first_records AS (
    SELECT o.issue_seq, p.trade_date, if(isnan(p.close_price), NULL, p.close_price) AS history_close
    FROM labelled_offerings o
    JOIN prices p ON p.symbol = o.symbol AND p.trade_date BETWEEN o.listing_date AND o.listing_date + 15
    WHERE p.series = 'EQ' OR (p.series = 'SM' AND o.security_type = 'SME')
    QUALIFY row_number() OVER (PARTITION BY o.issue_seq ORDER BY p.series = 'EQ', p.trade_date, p.price_seq) = 1
)
SELECT
    issue_seq, symbol, day_close, day_gain, history_close,
    (history_close - issue_price) / nullif(issue_price, 0) * 100 AS history_gain,
    CASE
        WHEN listing_date IS NULL THEN 'no_listing_date'
        WHEN trade_date IS NULL THEN 'no_history'
        WHEN history_close IS NULL THEN 'no_close'
        WHEN day_close IS NULL THEN 'no_stored_close'
        WHEN abs(history_close - day_close) > 0.005 THEN 'restated'
        ELSE 'confirmed'
    END AS status
FROM labelled_offerings LEFT JOIN first_records USING (issue_seq)
