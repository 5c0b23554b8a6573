-- uses: offerings_without_nan
SELECT * FROM offerings_without_nan WHERE day_gain IS NOT NULL
