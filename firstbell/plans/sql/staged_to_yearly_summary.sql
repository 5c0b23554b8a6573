-- uses: stage_issue_text, parse_issue_amounts, parse_issue_dates
WITH debuts AS (
    SELECT
        d.ipo_year,
        (if(isnan(p.close_price), NULL, p.close_price) - a.issue_price) / nullif(a.issue_price, 0) * 100 AS day_gain
    FROM stage_issue_text t
    JOIN parse_issue_dates d ON d.issue_seq = t.issue_seq
    JOIN parse_issue_amounts a ON a.issue_seq = t.issue_seq
    JOIN prices p ON p.symbol = t.symbol AND p.trade_date BETWEEN d.listing_date AND d.listing_date + 15
    WHERE t.security_type IN ('EQ', 'BE', 'SM', 'SME')
        AND (p.series = 'EQ' OR (p.series = 'SM' AND t.security_type = 'SME'))
    QUALIFY row_number() OVER (PARTITION BY t.issue_seq ORDER BY p.series = 'EQ', p.trade_date, p.price_seq) = 1
)
SELECT
    ipo_year,
    count(*) AS listed_count,
    avg(day_gain) AS mean_gain,
    median(day_gain) AS median_gain,
    100 * avg(CAST(day_gain > 0 AS INTEGER)) AS hit_rate,
    max(day_gain) AS best_gain,
    min(day_gain) AS worst_gain
FROM debuts
WHERE ipo_year IS NOT NULL AND day_gain IS NOT NULL
GROUP BY ipo_year
