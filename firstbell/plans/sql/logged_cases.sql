SELECT DISTINCT *, CAST(actual_gain > 0 AS INTEGER) AS label, CAST(p_gain > 0.5 AS INTEGER) AS prediction
FROM score_log
WHERE NOT isnan(p_gain) AND NOT isnan(actual_gain)
