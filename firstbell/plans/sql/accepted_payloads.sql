-- uses: distinct_payloads
SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS body
FROM distinct_payloads
WHERE status = 'ok' AND attempt <= CASE WHEN kind = 'prices' THEN 1 ELSE 3 END
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt, payload_id) = 1
