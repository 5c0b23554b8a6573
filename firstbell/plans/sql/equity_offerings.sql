-- uses: offerings_without_nan
SELECT * FROM offerings_without_nan WHERE security_type IN ('EQ', 'BE', 'SM', 'SME')
