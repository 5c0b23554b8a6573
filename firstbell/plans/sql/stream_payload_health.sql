-- uses: distinct_payloads
SELECT
    CAST(fetched_at AS DATE) AS fetch_date, kind, status,
    count(*) AS response_count,
    count(*) FILTER (attempt > 1) AS retry_count
FROM distinct_payloads
GROUP BY ALL
