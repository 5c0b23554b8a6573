SELECT * REPLACE (
    if(isnan(issue_price), NULL, issue_price) AS issue_price,
    if(isnan(band_low), NULL, band_low) AS band_low,
    if(isnan(band_high), NULL, band_high) AS band_high,
    if(isnan(face_value), NULL, face_value) AS face_value,
    if(isnan(qib_subscription), NULL, qib_subscription) AS qib_subscription,
    if(isnan(nii_subscription), NULL, nii_subscription) AS nii_subscription,
    if(isnan(rii_subscription), NULL, rii_subscription) AS rii_subscription,
    if(isnan(employee_subscription), NULL, employee_subscription) AS employee_subscription,
    if(isnan(total_subscription), NULL, total_subscription) AS total_subscription,
    if(isnan(qib_shares_offered), NULL, qib_shares_offered) AS qib_shares_offered,
    if(isnan(nii_shares_offered), NULL, nii_shares_offered) AS nii_shares_offered,
    if(isnan(rii_shares_offered), NULL, rii_shares_offered) AS rii_shares_offered,
    if(isnan(total_shares_offered), NULL, total_shares_offered) AS total_shares_offered,
    if(isnan(qib_shares_bid), NULL, qib_shares_bid) AS qib_shares_bid,
    if(isnan(nii_shares_bid), NULL, nii_shares_bid) AS nii_shares_bid,
    if(isnan(rii_shares_bid), NULL, rii_shares_bid) AS rii_shares_bid,
    if(isnan(total_shares_bid), NULL, total_shares_bid) AS total_shares_bid,
    if(isnan(day_close), NULL, day_close) AS day_close,
    if(isnan(week_close), NULL, week_close) AS week_close,
    if(isnan(day_gain), NULL, day_gain) AS day_gain,
    if(isnan(week_gain), NULL, week_gain) AS week_gain
)
FROM offerings
