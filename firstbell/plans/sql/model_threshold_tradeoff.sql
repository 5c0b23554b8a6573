-- uses: logged_cases
SELECT
    model_name,
    p_gain AS threshold,
    count(*) OVER picks AS pick_count,
    sum(label) OVER picks / nullif(sum(label) OVER everything, 0) AS winners_kept,
    (sum(1 - label) OVER everything - sum(1 - label) OVER picks)
        / nullif(sum(1 - label) OVER everything, 0) AS losers_avoided,
    avg(actual_gain) OVER picks AS mean_pick_gain
FROM logged_cases
WINDOW everything AS (PARTITION BY model_name), picks AS (PARTITION BY model_name ORDER BY p_gain DESC)
QUALIFY row_number() OVER (PARTITION BY model_name, p_gain) = 1
