-- uses: model_features, chronological_split
SELECT s.issue_seq, s.split_name, f.* EXCLUDE (issue_seq, start_date)
FROM chronological_split s
JOIN model_features f ON f.issue_seq = s.issue_seq
