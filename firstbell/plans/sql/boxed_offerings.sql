-- uses: listed_offerings
SELECT
    *,
    CASE WHEN day_gain < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN day_gain > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM (
    SELECT
        *,
        quantile_cont(day_gain, 0.25) OVER (PARTITION BY ipo_year) AS q1,
        quantile_cont(day_gain, 0.75) OVER (PARTITION BY ipo_year) AS q3
    FROM listed_offerings
    WHERE ipo_year IS NOT NULL AND day_gain BETWEEN -100 AND 200
)
