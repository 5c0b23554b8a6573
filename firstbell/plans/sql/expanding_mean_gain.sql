-- uses: listed_offerings
SELECT
    issue_seq,
    row_number() OVER so_far AS row_no,
    listing_date,
    day_gain,
    avg(day_gain) OVER so_far AS expanding_mean
FROM listed_offerings
WHERE listing_date IS NOT NULL
WINDOW so_far AS (ORDER BY listing_date, issue_seq)
