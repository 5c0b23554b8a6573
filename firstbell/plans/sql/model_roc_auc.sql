-- uses: logged_cases
-- The rank-sum form: tied scores share their mean rank.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name ORDER BY p_gain)
            + (count(*) OVER (PARTITION BY model_name, p_gain) - 1) / 2 AS mean_rank
    FROM logged_cases
)
SELECT
    model_name,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_name
