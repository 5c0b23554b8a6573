-- uses: accepted_payloads
WITH lists AS (
    SELECT
        payload_id,
        symbol,
        CASE
            WHEN json_type(body, '$.issueInfo') = 'ARRAY' THEN json_extract(body, '$.issueInfo[*]')
            WHEN json_type(body, '$.issueInfo.dataList') <> 'NULL' THEN json_extract(body, '$.issueInfo.dataList[*]')
            ELSE json_extract(body, '$.issueInfo.data[*]')
        END AS items
    FROM accepted_payloads
    WHERE kind = 'detail'
)
SELECT
    payload_id,
    CAST(entry_pos AS INTEGER) AS entry_pos,
    symbol,
    item ->> 'title' AS title,
    item ->> 'value' AS entry_value
FROM (SELECT payload_id, symbol, unnest(items) AS item, unnest(range(len(items))) AS entry_pos FROM lists)
WHERE json_type(item) = 'OBJECT'
