-- uses: pending_offerings
SELECT
    issue_seq,
    symbol,
    CASE WHEN security_type = 'SME' THEN 'SM' ELSE 'EQ' END AS series,
    listing_date AS from_date,
    listing_date + 15 AS to_date
FROM pending_offerings
