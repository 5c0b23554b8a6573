-- uses: labelled_offerings
SELECT
    issue_seq,
    row_number() OVER (ORDER BY start_date NULLS LAST, issue_seq) AS row_no,
    start_date,
    if(5 * row_no <= 4 * count(*) OVER (), 'train', 'test') AS split_name
FROM labelled_offerings
