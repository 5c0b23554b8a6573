-- uses: listing_returns
SELECT * FROM listing_returns
