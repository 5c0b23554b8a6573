-- uses: model_confusion_counts
WITH ratios AS (
    SELECT
        model_name,
        CAST(label AS VARCHAR) AS class_name,
        CAST(sum(case_count) OVER (PARTITION BY model_name, label) AS BIGINT) AS support,
        coalesce(case_count / nullif(sum(case_count) OVER (PARTITION BY model_name, prediction), 0), 0) AS p,
        coalesce(case_count / nullif(support, 0), 0) AS r
    FROM model_confusion_counts
    QUALIFY label = prediction
),
classes AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM ratios)
SELECT model_name, class_name, p AS precision_score, r AS recall_score, f1 AS f1_score, support FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM classes GROUP BY model_name
UNION ALL
SELECT
    model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
    CAST(sum(support) AS BIGINT)
FROM classes
GROUP BY model_name
