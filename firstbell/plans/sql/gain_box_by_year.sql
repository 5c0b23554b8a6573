-- uses: boxed_offerings
SELECT
    ipo_year,
    count(*) AS gain_count,
    q1,
    median(day_gain) AS median_gain,
    q3,
    least(min(day_gain) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_low,
    greatest(max(day_gain) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_high,
    count(side) AS outlier_count
FROM boxed_offerings
GROUP BY ipo_year, q1, q3
