WITH cells AS (
    SELECT issue_seq, field, regexp_replace(written, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cell
    FROM issues_raw UNPIVOT INCLUDE NULLS (written FOR field IN (start_date, end_date, listing_date))
),
parsed AS (
    SELECT
        issue_seq,
        field,
        CAST(CASE
            WHEN regexp_full_match(cell, '\d\d?-[A-Za-z]+-\d{4}') THEN try_strptime(cell, ['%d-%b-%Y', '%d-%B-%Y'])
            WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') THEN try_strptime(cell, '%Y-%m-%d')
            WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d? [\d:]+') THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN try_strptime(cell, '%m/%d/%Y')
            WHEN regexp_full_match(cell, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(cell, '%d %b %Y')
            WHEN regexp_full_match(cell, '[A-Za-z]+ \d\d?, \d{4}') THEN try_strptime(cell, '%b %d, %Y')
        END AS DATE) AS parsed_date
    FROM cells
),
dates AS (
    SELECT
        issue_seq,
        max(parsed_date) FILTER (field = 'start_date') AS start_date,
        max(parsed_date) FILTER (field = 'end_date') AS end_date,
        max(parsed_date) FILTER (field = 'listing_date') AS listing_date
    FROM parsed
    GROUP BY issue_seq
)
SELECT *, CAST(year(start_date) AS INTEGER) AS ipo_year, CAST(month(start_date) AS INTEGER) AS ipo_month
FROM dates
