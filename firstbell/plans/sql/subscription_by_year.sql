-- uses: listed_offerings
SELECT
    ipo_year,
    if(median(qib_subscription) > 100, 100, median(qib_subscription)) AS qib_median,
    if(median(nii_subscription) > 100, 100, median(nii_subscription)) AS nii_median,
    if(median(rii_subscription) > 100, 100, median(rii_subscription)) AS rii_median
FROM listed_offerings
WHERE total_subscription > 0 AND ipo_year IS NOT NULL
GROUP BY ipo_year
