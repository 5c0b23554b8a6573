-- uses: listed_offerings
SELECT
    if(grouping(ipo_year) = 1, 'all', ipo_year::VARCHAR) AS period, count(*) AS listed_count,
    avg(day_gain) AS mean_gain, median(day_gain) AS median_gain,
    100 * avg((day_gain > 0)::INT) AS hit_rate, 100 * avg((day_gain < 0)::INT) AS negative_pct,
    max(day_gain) AS best_gain, min(day_gain) AS worst_gain
FROM listed_offerings
GROUP BY ROLLUP (ipo_year)
HAVING period IS NOT NULL
