-- uses: listed_offerings
WITH ranked AS (
    SELECT *, (row_number() OVER (ORDER BY total_subscription, issue_seq) - 1) * 10 // count(*) OVER () AS tenth
    FROM listed_offerings
    WHERE total_subscription > 0
)
SELECT
    CAST(tenth + 1 AS INTEGER) AS demand_group,
    min(total_subscription) AS least_subscription,
    max(total_subscription) AS most_subscription,
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate
FROM ranked
GROUP BY tenth
