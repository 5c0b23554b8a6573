-- uses: offerings_without_nan
SELECT
    issue_seq,
    row_number() OVER (ORDER BY ipo_year NULLS LAST, issue_seq) AS row_no,
    * EXCLUDE (issue_seq) REPLACE (
        nullif(symbol, '') AS symbol,
        nullif(company_name, '') AS company_name,
        nullif(security_type, '') AS security_type,
        nullif(issue_size, '') AS issue_size,
        nullif(issue_type, '') AS issue_type,
        nullif(listing_at, '') AS listing_at,
        nullif(categories, '') AS categories,
        nullif(registrar, '') AS registrar
    )
FROM offerings_without_nan
