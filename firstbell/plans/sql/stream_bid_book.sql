-- uses: clean_bids
SELECT
    symbol,
    investor_class,
    count(*) AS bid_count,
    arg_min(shares_offered, bid_seq) AS shares_offered,
    arg_min(shares_bid, bid_seq) AS shares_bid,
    arg_min(subscription, bid_seq) AS subscription
FROM clean_bids
WHERE symbol IS NOT NULL
GROUP BY symbol, investor_class
