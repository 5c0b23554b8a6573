-- uses: build_offerings, offerings_without_nan
WITH batch AS (
    SELECT * FROM build_offerings
    WHERE symbol IS NOT NULL AND start_date IS NOT NULL
    QUALIFY issue_seq = max(issue_seq) OVER (PARTITION BY symbol, start_date)
),
restated AS (
    SELECT
        o.issue_seq, b.* EXCLUDE (issue_seq), o.day_close, o.week_close, o.day_gain, o.week_gain,
        o.issue_price IS NOT DISTINCT FROM b.issue_price
            AND o.listing_date IS NOT DISTINCT FROM b.listing_date AS still_valid
    FROM offerings_without_nan o
    JOIN batch b ON b.symbol = o.symbol AND b.start_date = o.start_date
)
SELECT 'kept' AS action, * FROM offerings_without_nan ANTI JOIN batch USING (symbol, start_date)
UNION ALL BY NAME
SELECT 'inserted' AS action, * REPLACE (
    (SELECT coalesce(max(issue_seq), 0) FROM offerings) + row_number() OVER (ORDER BY issue_seq) AS issue_seq
)
FROM batch ANTI JOIN offerings USING (symbol, start_date)
UNION ALL BY NAME
SELECT 'updated' AS action, * EXCLUDE (still_valid) REPLACE (
    if(still_valid, day_close, NULL) AS day_close,
    if(still_valid, week_close, NULL) AS week_close,
    if(still_valid, day_gain, NULL) AS day_gain,
    if(still_valid, week_gain, NULL) AS week_gain
)
FROM restated
