-- uses: listed_offerings
WITH debuts AS (SELECT issue_seq, symbol, company_name, ipo_year, day_gain FROM listed_offerings)
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY day_gain DESC, issue_seq) AS INTEGER) AS place, *
FROM debuts
QUALIFY place <= 20
UNION ALL
SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY day_gain, issue_seq) AS INTEGER) AS place, *
FROM debuts
QUALIFY place <= 20
