-- uses: listed_offerings
SELECT
    CAST(month_no AS INTEGER) AS ipo_month,
    strftime(make_date(2000, month_no, 1), '%b') AS month_name,
    count(day_gain) AS listed_count,
    coalesce(median(day_gain), 0) AS median_gain
FROM range(1, 13) AS calendar (month_no)
LEFT JOIN listed_offerings ON month(start_date) = month_no
GROUP BY month_no
