-- uses: listed_offerings
SELECT
    issue_seq,
    least(greatest(day_gain, -100), 200) AS clipped_day_gain,
    least(greatest(week_gain, -100), 200) AS clipped_week_gain
FROM listed_offerings
WHERE week_gain IS NOT NULL
