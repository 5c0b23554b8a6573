-- uses: listed_offerings
WITH gains AS (SELECT day_gain AS gain FROM listed_offerings WHERE day_gain BETWEEN -50 AND 150),
span AS (
    SELECT
        min(gain) - if(min(gain) = max(gain), 0.5, 0) AS low,
        max(gain) + if(min(gain) = max(gain), 0.5, 0) AS high,
        unnest(range(1, 41)) AS bin_no
    FROM gains
    HAVING count(*) > 0
),
bins AS (
    SELECT
        CAST(bin_no AS INTEGER) AS bin_no,
        low + (bin_no - 1) * ((high - low) / 40) AS bin_low,
        if(bin_no = 40, high, low + bin_no * ((high - low) / 40)) AS bin_high
    FROM span
)
SELECT bin_no, bin_low, bin_high, count(gain) AS gain_count
FROM bins
LEFT JOIN gains ON gain >= bin_low AND (gain < bin_high OR bin_no = 40)
GROUP BY bin_no, bin_low, bin_high
