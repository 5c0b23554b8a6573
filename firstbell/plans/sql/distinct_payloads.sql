SELECT
    *,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN regexp_matches(body, '^[ \t\r\n]*<') THEN 'markup'
        WHEN NOT json_valid(body) THEN 'malformed'
        ELSE 'ok'
    END AS status
FROM (SELECT DISTINCT * FROM payloads)
