-- uses: listed_offerings
WITH metrics AS (
    SELECT
        unnest(range(1, 8)) AS place,
        unnest([
            'issue_price', 'qib_subscription', 'nii_subscription', 'rii_subscription', 'total_subscription',
            'day_gain', 'week_gain'
        ]) AS metric
),
complete AS (
    SELECT [
        issue_price, qib_subscription, nii_subscription, rii_subscription, total_subscription, day_gain, week_gain
    ] AS figures
    FROM listed_offerings
    WHERE list_count(figures) = 7
)
SELECT
    a.metric AS metric_a,
    b.metric AS metric_b,
    count(figures) AS row_count,
    nullif(corr(figures[a.place], figures[b.place]), 'NaN') AS correlation
FROM metrics a
JOIN metrics b ON a.place > b.place
LEFT JOIN complete ON true
GROUP BY a.metric, b.metric
