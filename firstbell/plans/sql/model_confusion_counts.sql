-- uses: logged_cases
SELECT
    model_name,
    unnest([0, 0, 1, 1]) AS label,
    unnest([0, 1, 0, 1]) AS prediction,
    unnest([
        count(*) FILTER (c.label = 0 AND c.prediction = 0),
        count(*) FILTER (c.label = 0 AND c.prediction = 1),
        count(*) FILTER (c.label = 1 AND c.prediction = 0),
        count(*) FILTER (c.label = 1 AND c.prediction = 1)
    ]) AS case_count
FROM logged_cases c
GROUP BY model_name
