-- uses: listed_offerings
SELECT bucket_no, bucket_label, count(*) AS listed_count, avg(day_gain) AS mean_gain, median(day_gain) AS median_gain
FROM listed_offerings
JOIN (
    VALUES
        (1, '₹0-50', 0, 50),
        (2, '₹50-100', 50, 100),
        (3, '₹100-200', 100, 200),
        (4, '₹200-500', 200, 500),
        (5, '₹500-1000', 500, 1000),
        (6, '₹1000-2500', 1000, 2500),
        (7, '₹2500+', 2500, CAST('Infinity' AS DOUBLE))
) AS buckets (bucket_no, bucket_label, low, high) ON issue_price > low AND issue_price <= high
GROUP BY bucket_no, bucket_label
