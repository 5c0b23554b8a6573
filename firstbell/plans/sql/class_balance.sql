-- uses: split_features
WITH sizes AS (
    SELECT
        cells.split_name,
        cells.label,
        count(*) FILTER (f.label = cells.label) AS row_count,
        count(f.label) AS split_rows
    FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) AS cells (split_name, label)
    LEFT JOIN split_features f ON f.split_name = cells.split_name
    GROUP BY ALL
)
SELECT
    *,
    row_count / nullif(split_rows, 0) AS class_share,
    CASE WHEN split_name = 'train' THEN split_rows / nullif(2 * row_count, 0) END AS class_weight
FROM sizes
