-- uses: recent_issues, accepted_payloads
SELECT
    i.issue_seq, i.symbol, d.series,
    d.payload_id AS detail_payload_id,
    d.series <> CASE WHEN i.security_type = 'SME' THEN 'SM' ELSE 'EQ' END AS used_fallback
FROM recent_issues i
JOIN accepted_payloads d ON d.symbol = i.symbol AND d.kind = 'detail' AND d.series IN ('EQ', 'SM')
QUALIFY row_number() OVER (PARTITION BY i.issue_seq ORDER BY used_fallback, d.payload_id) = 1
