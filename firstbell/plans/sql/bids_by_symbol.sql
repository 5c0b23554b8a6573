-- uses: clean_bids
-- arg_min skips rows whose value is null.
SELECT
    symbol,
    arg_min(subscription, bid_seq) FILTER (investor_class = 'QIB') AS qib_subscription,
    arg_min(subscription, bid_seq) FILTER (investor_class = 'NII') AS nii_subscription,
    arg_min(subscription, bid_seq) FILTER (investor_class = 'RII') AS rii_subscription,
    arg_min(subscription, bid_seq) FILTER (investor_class = 'Employee') AS employee_subscription,
    arg_min(subscription, bid_seq) FILTER (investor_class = 'Total') AS total_subscription,
    arg_min(shares_offered, bid_seq) FILTER (investor_class = 'QIB') AS qib_shares_offered,
    arg_min(shares_offered, bid_seq) FILTER (investor_class = 'NII') AS nii_shares_offered,
    arg_min(shares_offered, bid_seq) FILTER (investor_class = 'RII') AS rii_shares_offered,
    arg_min(shares_offered, bid_seq) FILTER (investor_class = 'Total') AS total_shares_offered,
    arg_min(shares_bid, bid_seq) FILTER (investor_class = 'QIB') AS qib_shares_bid,
    arg_min(shares_bid, bid_seq) FILTER (investor_class = 'NII') AS nii_shares_bid,
    arg_min(shares_bid, bid_seq) FILTER (investor_class = 'RII') AS rii_shares_bid,
    arg_min(shares_bid, bid_seq) FILTER (investor_class = 'Total') AS total_shares_bid
FROM clean_bids
WHERE symbol IS NOT NULL AND coalesce(subscription, shares_offered, shares_bid) IS NOT NULL
GROUP BY symbol
