-- uses: listed_offerings
SELECT
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS positive_pct,
    100 * avg(CAST(day_gain < 0 AS INTEGER)) AS negative_pct,
    max(day_gain) AS max_gain,
    min(day_gain) AS min_gain
FROM listed_offerings
