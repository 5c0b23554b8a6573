-- uses: distinct_payloads, accepted_payloads
SELECT
    payload_id, request_id, kind, attempt, status,
    payload_id IN (SELECT payload_id FROM accepted_payloads) AS accepted
FROM distinct_payloads
