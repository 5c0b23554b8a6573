-- uses: listed_offerings
SELECT
    ipo_year,
    count(*) AS pair_count,
    avg(day_gain) AS mean_day_gain,
    avg(week_gain) AS mean_week_gain,
    100 * avg(CAST(week_gain > day_gain AS INTEGER)) AS week_better_pct,
    nullif(corr(day_gain, week_gain), 'NaN') AS correlation
FROM listed_offerings
WHERE week_gain IS NOT NULL AND ipo_year IS NOT NULL
GROUP BY ipo_year
