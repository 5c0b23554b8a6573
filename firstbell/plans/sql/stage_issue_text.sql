-- uses: placeholders
SELECT
    issue_seq,
    if(symbol IN (SELECT token FROM placeholders), NULL, symbol) AS symbol,
    if(company_name IN (SELECT token FROM placeholders), NULL, company_name) AS company_name,
    if(security_type IN (SELECT token FROM placeholders), NULL, security_type) AS security_type,
    if(start_date IN (SELECT token FROM placeholders), NULL, start_date) AS start_date,
    if(end_date IN (SELECT token FROM placeholders), NULL, end_date) AS end_date,
    if(price_range IN (SELECT token FROM placeholders), NULL, price_range) AS price_range,
    if(issue_price IN (SELECT token FROM placeholders), NULL, issue_price) AS issue_price,
    if(listing_date IN (SELECT token FROM placeholders), NULL, listing_date) AS listing_date,
    if(issue_period IN (SELECT token FROM placeholders), NULL, issue_period) AS issue_period,
    if(issue_type IN (SELECT token FROM placeholders), NULL, issue_type) AS issue_type,
    if(detail_price_range IN (SELECT token FROM placeholders), NULL, detail_price_range) AS detail_price_range,
    if(discount IN (SELECT token FROM placeholders), NULL, discount) AS discount,
    if(face_value IN (SELECT token FROM placeholders), NULL, face_value) AS face_value,
    if(lot_size IN (SELECT token FROM placeholders), NULL, lot_size) AS lot_size,
    if(listing_at IN (SELECT token FROM placeholders), NULL, listing_at) AS listing_at,
    if(issue_size IN (SELECT token FROM placeholders), NULL, issue_size) AS issue_size,
    if(fresh_issue_size IN (SELECT token FROM placeholders), NULL, fresh_issue_size) AS fresh_issue_size,
    if(ofs_issue_size IN (SELECT token FROM placeholders), NULL, ofs_issue_size) AS ofs_issue_size,
    if(total_issue_size IN (SELECT token FROM placeholders), NULL, total_issue_size) AS total_issue_size,
    if(categories IN (SELECT token FROM placeholders), NULL, categories) AS categories,
    if(upi_sub_categories IN (SELECT token FROM placeholders), NULL, upi_sub_categories) AS upi_sub_categories,
    if(registrar IN (SELECT token FROM placeholders), NULL, registrar) AS registrar
FROM issues_raw
