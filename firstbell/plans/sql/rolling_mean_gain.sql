-- uses: listed_offerings
SELECT
    issue_seq, listing_date, day_gain,
    CASE WHEN count(*) OVER latest >= 5 THEN avg(day_gain) OVER latest END AS rolling_mean
FROM listed_offerings
WHERE listing_date IS NOT NULL
WINDOW latest AS (ORDER BY listing_date, issue_seq ROWS 19 PRECEDING)
