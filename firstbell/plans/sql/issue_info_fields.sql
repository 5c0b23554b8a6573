-- uses: accepted_payloads, issue_info_entries
WITH cleaned AS (
    SELECT
        payload_id,
        entry_pos AS pos,
        regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title,
        trim(regexp_replace(coalesce(entry_value, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '"') AS cell
    FROM issue_info_entries
)
SELECT
    payload_id,
    arg_min(cell, pos) FILTER (title = 'Issue Period') AS issue_period,
    arg_min(cell, pos) FILTER (title = 'Issue Type') AS issue_type,
    arg_min(cell, pos) FILTER (title = 'Price Range') AS detail_price_range,
    arg_min(cell, pos) FILTER (title = 'Discount') AS discount,
    arg_min(cell, pos) FILTER (title = 'Face Value') AS face_value,
    arg_min(cell, pos) FILTER (title = 'Lot Size') AS lot_size,
    arg_min(cell, pos) FILTER (title = 'Listing At') AS listing_at,
    arg_min(cell, pos) FILTER (title IN ('Issue Size', 'Issue Size (in Crores)')) AS issue_size,
    arg_min(cell, pos) FILTER (title IN ('Fresh Issue Size', 'Fresh Issue Size (in Crores)')) AS fresh_issue_size,
    arg_min(cell, pos) FILTER (title IN ('OFS Issue Size', 'OFS Issue Size (in Crores)')) AS ofs_issue_size,
    arg_min(cell, pos) FILTER (title IN ('Total Issue Size', 'Total Issue Size (in Crores)')) AS total_issue_size,
    arg_min(cell, pos) FILTER (title = 'Categories applicable') AS categories,
    arg_min(cell, pos) FILTER (title = 'Sub-Categories applicable for UPI') AS upi_sub_categories,
    arg_min(cell, pos) FILTER (title = 'Name of the Registrar') AS registrar
FROM accepted_payloads
LEFT JOIN cleaned USING (payload_id)
WHERE kind = 'detail'
GROUP BY payload_id
