-- uses: labelled_offerings, issue_size_numbers
SELECT
    issue_seq,
    start_date,
    CAST(day_gain > 0 AS INTEGER) AS label,
    issue_price, issue_size_number, qib_subscription, nii_subscription, rii_subscription, total_subscription,
    CAST(if(count(ipo_year) OVER () = 0, year(start_date), ipo_year) AS DOUBLE) AS ipo_year,
    CAST(month(start_date) AS DOUBLE) AS ipo_month,
    CAST(if(security_type IN ('SME', 'SM'), 1, 0) AS DOUBLE) AS is_sme
FROM labelled_offerings
JOIN issue_size_numbers USING (issue_seq)
