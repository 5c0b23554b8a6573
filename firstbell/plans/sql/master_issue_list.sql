-- uses: accepted_payloads
WITH pages AS (SELECT payload_id, json_extract(body, '$[*]') AS items FROM accepted_payloads WHERE kind = 'master')
SELECT
    payload_id,
    CAST(list_pos AS INTEGER) AS list_pos,
    item ->> 'symbol' AS symbol,
    coalesce(item ->> 'companyName', item ->> 'company', item ->> 'symbol') AS company_name,
    item ->> 'securityType' AS security_type,
    item ->> 'ipoStartDate' AS start_date,
    item ->> 'ipoEndDate' AS end_date,
    item ->> 'priceRange' AS price_range,
    item ->> 'issuePrice' AS issue_price,
    item ->> 'listingDate' AS listing_date
FROM (SELECT payload_id, unnest(items) AS item, unnest(range(len(items))) AS list_pos FROM pages)
WHERE json_type(item) = 'OBJECT'
