-- uses: recent_issues, resolve_issue_details
SELECT i.payload_id, i.list_pos, i.symbol, r.series, r.detail_payload_id
FROM recent_issues i
LEFT JOIN resolve_issue_details r ON r.issue_seq = i.issue_seq
