-- uses: split_features
WITH train AS (SELECT * FROM split_features WHERE split_name = 'train')
SELECT
    issue_seq, split_name, label,
    coalesce(issue_price, (SELECT median(issue_price) FROM train), 0) AS issue_price,
    coalesce(issue_size_number, (SELECT median(issue_size_number) FROM train), 0) AS issue_size_number,
    coalesce(qib_subscription, (SELECT median(qib_subscription) FROM train), 0) AS qib_subscription,
    coalesce(nii_subscription, (SELECT median(nii_subscription) FROM train), 0) AS nii_subscription,
    coalesce(rii_subscription, (SELECT median(rii_subscription) FROM train), 0) AS rii_subscription,
    coalesce(total_subscription, (SELECT median(total_subscription) FROM train), 0) AS total_subscription,
    coalesce(ipo_year, (SELECT median(ipo_year) FROM train), 0) AS ipo_year,
    coalesce(ipo_month, (SELECT median(ipo_month) FROM train), 0) AS ipo_month,
    coalesce(is_sme, (SELECT median(is_sme) FROM train), 0) AS is_sme
FROM split_features
