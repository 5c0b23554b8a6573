-- uses: listed_offerings
WITH subscribed AS (
    SELECT *, least(greatest(day_gain, -100), 300) AS clipped_gain FROM listed_offerings WHERE total_subscription > 0
)
SELECT 'total' AS panel, issue_seq, ipo_year, least(total_subscription, 200) AS subscription, clipped_gain
FROM subscribed
UNION ALL
SELECT 'retail', issue_seq, ipo_year, least(rii_subscription, 100), clipped_gain
FROM subscribed
WHERE rii_subscription > 0
