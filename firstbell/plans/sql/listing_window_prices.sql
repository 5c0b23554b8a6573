-- uses: pending_offerings
SELECT o.issue_seq, p.price_seq, p.series, p.trade_date, if(isnan(p.close_price), NULL, p.close_price) AS close_price
FROM pending_offerings o
JOIN prices p ON p.symbol = o.symbol AND p.trade_date BETWEEN o.listing_date AND o.listing_date + 15
QUALIFY p.series = CASE
    WHEN o.security_type = 'SME' AND bool_or(p.series = 'SM') OVER (PARTITION BY o.issue_seq) THEN 'SM'
    ELSE 'EQ'
END
