-- uses: listed_offerings
SELECT security_type, count(*) AS listed_count, avg(day_gain) AS mean_gain FROM listed_offerings GROUP BY security_type
