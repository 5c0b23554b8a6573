-- uses: offerings_without_nan
SELECT column_name, filled_count, (SELECT count(*) FROM offerings) AS row_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (issue_seq))) FROM offerings_without_nan)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_count
)
