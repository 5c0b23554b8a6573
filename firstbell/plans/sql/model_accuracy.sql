-- uses: logged_cases
SELECT
    model_name,
    count(*) AS case_count,
    avg(CAST(label = prediction AS INTEGER)) AS accuracy,
    avg(label) AS positive_share
FROM logged_cases
GROUP BY model_name
