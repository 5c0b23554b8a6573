-- uses: offerings_without_nan
SELECT * FROM offerings_without_nan WHERE listing_date IS NOT NULL AND issue_price IS NOT NULL AND day_gain IS NULL
