-- uses: recent_issues, resolve_issue_details
SELECT i.issue_seq, i.symbol, i.company_name, count(DISTINCT p.payload_id) AS responses_seen
FROM recent_issues i
LEFT JOIN payloads p ON p.symbol = i.symbol AND p.kind = 'detail' AND p.series IN ('EQ', 'SM')
WHERE i.issue_seq NOT IN (SELECT issue_seq FROM resolve_issue_details)
GROUP BY ALL
