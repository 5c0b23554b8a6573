-- uses: equity_offerings
SELECT * FROM equity_offerings WHERE day_gain IS NOT NULL
