SELECT
    issue_seq,
    CAST(regexp_extract_all(replace(issue_price, ',', ''), '\d+(?:\.\d+)?')[1] AS DOUBLE) AS issue_price,
    CAST(regexp_extract_all(replace(price_range, ',', ''), '\d+(?:\.\d+)?')[1] AS DOUBLE) AS band_low,
    CAST(regexp_extract_all(replace(price_range, ',', ''), '\d+(?:\.\d+)?')[-1] AS DOUBLE) AS band_high,
    CAST(regexp_extract_all(replace(face_value, ',', ''), '\d+(?:\.\d+)?')[1] AS DOUBLE) AS face_value,
    TRY_CAST(regexp_extract_all(replace(lot_size, ',', ''), '\d+')[1] AS BIGINT) AS lot_size
FROM issues_raw
