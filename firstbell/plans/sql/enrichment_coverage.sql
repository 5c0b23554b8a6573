-- uses: offerings_without_nan, listing_returns
SELECT
    o.ipo_year,
    CASE
        WHEN o.day_gain IS NOT NULL THEN 'finished'
        WHEN o.listing_date IS NULL THEN 'no_listing_date'
        WHEN coalesce(o.issue_price, 0) = 0 THEN 'no_issue_price'
        WHEN r.issue_seq IS NULL THEN 'no_history'
        WHEN r.day_close IS NULL THEN 'no_close'
        ELSE 'fillable'
    END AS outcome,
    count(*) AS offering_count
FROM offerings_without_nan o
LEFT JOIN listing_returns r ON r.issue_seq = o.issue_seq
GROUP BY ALL
