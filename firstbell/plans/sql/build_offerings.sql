-- uses: stage_issue_text, parse_issue_amounts, parse_issue_dates, bids_by_symbol
SELECT
    t.issue_seq, t.symbol, t.company_name, t.security_type,
    d.ipo_year, d.start_date, d.end_date, d.listing_date,
    a.issue_price, a.band_low, a.band_high, a.face_value, a.lot_size,
    t.issue_size, t.issue_type, t.listing_at, t.categories, t.registrar,
    b.* EXCLUDE (symbol)
FROM stage_issue_text t
JOIN parse_issue_dates d ON d.issue_seq = t.issue_seq
JOIN parse_issue_amounts a ON a.issue_seq = t.issue_seq
LEFT JOIN bids_by_symbol b ON b.symbol = t.symbol
