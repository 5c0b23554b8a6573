-- uses: master_issue_list
WITH trimmed AS (
    SELECT *, regexp_replace(start_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cell FROM master_issue_list
),
dated AS (
    SELECT *, CAST(try_strptime(cell, ['%d-%b-%Y', '%d-%B-%Y']) AS DATE) AS opened_on
    FROM trimmed
    WHERE regexp_full_match(cell, '\d\d?-[A-Za-z]+-\d{4}')
)
SELECT
    row_number() OVER (ORDER BY opened_on, payload_id, list_pos) AS issue_seq,
    payload_id, list_pos, symbol, company_name, security_type, opened_on
FROM dated
WHERE year(opened_on) >= 2016
