-- uses: offerings_without_nan, listing_returns
SELECT
    o.issue_seq, o.symbol, o.listing_date, o.issue_price,
    coalesce(r.day_close, o.day_close) AS day_close,
    coalesce(r.week_close, o.week_close) AS week_close,
    coalesce(r.day_gain, o.day_gain) AS day_gain,
    coalesce(r.week_gain, o.week_gain) AS week_gain
FROM offerings_without_nan o
LEFT JOIN listing_returns r ON r.issue_seq = o.issue_seq
