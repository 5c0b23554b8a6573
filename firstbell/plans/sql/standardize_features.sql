-- uses: impute_features
WITH cells AS (
    UNPIVOT impute_features ON COLUMNS(* EXCLUDE (issue_seq, split_name, label)) INTO NAME feature VALUE cell
),
moments AS (
    SELECT
        feature,
        if(min(cell) = max(cell), min(cell), avg(cell)) AS centre,
        if(min(cell) = max(cell), 1, stddev_pop(cell)) AS spread
    FROM cells
    WHERE split_name = 'train'
    GROUP BY feature
),
scaled AS (
    SELECT *, (cell - coalesce(centre, 0)) / coalesce(spread, 1) AS z FROM cells LEFT JOIN moments USING (feature)
)
SELECT
    issue_seq, split_name, label,
    max(z) FILTER (feature = 'issue_price') AS issue_price,
    max(z) FILTER (feature = 'issue_size_number') AS issue_size_number,
    max(z) FILTER (feature = 'qib_subscription') AS qib_subscription,
    max(z) FILTER (feature = 'nii_subscription') AS nii_subscription,
    max(z) FILTER (feature = 'rii_subscription') AS rii_subscription,
    max(z) FILTER (feature = 'total_subscription') AS total_subscription,
    max(z) FILTER (feature = 'ipo_year') AS ipo_year,
    max(z) FILTER (feature = 'ipo_month') AS ipo_month,
    max(z) FILTER (feature = 'is_sme') AS is_sme
FROM scaled
GROUP BY issue_seq, split_name, label
