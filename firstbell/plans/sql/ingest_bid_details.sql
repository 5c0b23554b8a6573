-- uses: accepted_payloads, recent_issues, resolve_issue_details
WITH lists AS (
    SELECT i.issue_seq, i.symbol, i.company_name, json_extract(d.body, '$.bidDetails[*]') AS items
    FROM recent_issues i
    JOIN resolve_issue_details r ON r.issue_seq = i.issue_seq
    JOIN accepted_payloads d ON d.payload_id = r.detail_payload_id
)
SELECT
    issue_seq,
    CAST(bid_pos AS INTEGER) AS bid_pos,
    symbol,
    company_name,
    item ->> 'category' AS category,
    item ->> 'noOfSharesOffered' AS shares_offered,
    item ->> 'noOfsharesBid' AS shares_bid,
    item ->> 'noOfTime' AS subscription
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS bid_pos FROM lists)
WHERE (item ->> 'category') NOT IN ('', 'Category')
