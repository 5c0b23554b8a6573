-- uses: clean_bids
SELECT investor_class, count(*) AS bid_count FROM clean_bids GROUP BY investor_class
