SELECT
    issue_seq,
    TRY_CAST(regexp_extract(replace(issue_size, ',', ''), '[0-9.]+') AS DOUBLE) AS issue_size_number,
    TRY_CAST(regexp_extract(replace(issue_size, ',', ''), '\d+(?:\.\d+)?') AS DOUBLE) AS first_number
FROM offerings
