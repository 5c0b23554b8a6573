-- uses: listed_offerings
SELECT
    ipo_year,
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate,
    max(day_gain) AS best_gain,
    min(day_gain) AS worst_gain
FROM listed_offerings
WHERE ipo_year IS NOT NULL
GROUP BY ipo_year
