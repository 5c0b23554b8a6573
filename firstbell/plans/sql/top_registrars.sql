-- uses: listed_offerings, registrar_names
SELECT
    registrar_name,
    CAST(row_number() OVER (ORDER BY count(*) DESC, registrar_name) AS INTEGER) AS place,
    left(registrar_name, 20) AS short_name,
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate
FROM listed_offerings
JOIN registrar_names USING (registrar)
GROUP BY registrar_name
QUALIFY place <= 8
