-- uses: equity_offerings
SELECT ipo_year, count(*) AS offering_count FROM equity_offerings WHERE ipo_year IS NOT NULL GROUP BY ipo_year
