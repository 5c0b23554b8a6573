-- uses: listed_offerings
SELECT
    if(security_type = 'EQ', 'Mainboard (EQ)', 'SME') AS board,
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate
FROM listed_offerings
GROUP BY board
