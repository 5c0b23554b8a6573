-- uses: boxed_offerings
SELECT issue_seq, ipo_year, symbol, day_gain, side FROM boxed_offerings WHERE side IS NOT NULL
