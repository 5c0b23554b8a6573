-- uses: accepted_payloads
WITH lists AS (SELECT *, json_extract(body, '$.data[*]') AS items FROM accepted_payloads WHERE kind = 'prices'),
texts AS (
    SELECT *, item ->> 'CH_TIMESTAMP' AS date_text, item ->> 'CH_CLOSING_PRICE' AS close_text
    FROM (SELECT * EXCLUDE (body, items), unnest(items) AS item, unnest(range(len(items))) AS pos FROM lists)
    WHERE json_type(item) = 'OBJECT'
)
SELECT
    payload_id,
    CAST(pos AS INTEGER) AS record_pos,
    symbol, series, from_date,
    CAST(try_strptime(date_text, ['%d-%b-%Y', '%Y-%m-%d']) AS DATE) AS trade_date,
    CASE WHEN regexp_full_match(close_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN TRY_CAST(close_text AS DOUBLE) END AS close_price
FROM texts
