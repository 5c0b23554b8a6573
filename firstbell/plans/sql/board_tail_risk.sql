-- uses: listed_offerings
SELECT
    if(security_type = 'EQ', 'Mainboard (EQ)', 'SME') AS board,
    count(*) AS listed_count,
    stddev_samp(day_gain) AS stddev_gain,
    quantile_cont(day_gain, 0.01) AS p01,
    quantile_cont(day_gain, 0.05) AS p05,
    quantile_cont(day_gain, 0.95) AS p95,
    quantile_cont(day_gain, 0.99) AS p99,
    avg(day_gain) FILTER (day_gain < 0) AS mean_loss,
    min(day_gain) AS worst_gain,
    max(day_gain) AS best_gain
FROM listed_offerings
GROUP BY board
