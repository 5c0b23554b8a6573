-- uses: equity_offerings
SELECT
    count(*) AS equity_count,
    count(day_gain) AS listed_count,
    min(ipo_year) AS first_year,
    max(ipo_year) AS last_year,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate,
    first(company_name ORDER BY day_gain DESC, issue_seq) FILTER (day_gain IS NOT NULL) AS best_company,
    first(ipo_year ORDER BY day_gain DESC, issue_seq) FILTER (day_gain IS NOT NULL) AS best_year,
    max(day_gain) AS best_gain,
    first(company_name ORDER BY day_gain, issue_seq) FILTER (day_gain IS NOT NULL) AS worst_company,
    first(ipo_year ORDER BY day_gain, issue_seq) FILTER (day_gain IS NOT NULL) AS worst_year,
    min(day_gain) AS worst_gain,
    count(day_gain) FILTER (security_type = 'EQ') AS mainboard_count,
    count(day_gain) FILTER (security_type <> 'EQ') AS sme_count,
    avg(day_gain) FILTER (security_type = 'EQ') AS mainboard_mean_gain,
    avg(day_gain) FILTER (security_type <> 'EQ') AS sme_mean_gain
FROM equity_offerings
