-- uses: master_issue_list, recent_issues, resolve_issue_details, issue_info_fields
SELECT i.issue_seq, m.* EXCLUDE (payload_id, list_pos), f.* EXCLUDE (payload_id)
FROM recent_issues i
JOIN master_issue_list m ON m.payload_id = i.payload_id AND m.list_pos = i.list_pos
JOIN resolve_issue_details r ON r.issue_seq = i.issue_seq
JOIN issue_info_fields f ON f.payload_id = r.detail_payload_id
