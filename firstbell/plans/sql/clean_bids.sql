-- uses: placeholders
SELECT * FROM (
    SELECT
        bid_seq,
        CASE WHEN symbol NOT IN (SELECT token FROM placeholders) THEN symbol END AS symbol,
        CASE
            WHEN category IS NULL OR category IN (SELECT token FROM placeholders) THEN 'Other'
            WHEN regexp_matches(lower(category), 'total') THEN 'Total'
            WHEN regexp_matches(lower(category), 'qualified institutional|qib')
                THEN if(regexp_matches(lower(category), 'foreign|domestic|mutual|others|insurance'), NULL, 'QIB')
            WHEN regexp_matches(lower(category), 'non institutional|nii')
                THEN if(regexp_matches(lower(category), 'more than|less than'), NULL, 'NII')
            WHEN regexp_matches(lower(category), 'retail|rii') THEN 'RII'
            WHEN regexp_matches(lower(category), 'employee') THEN 'Employee'
        END AS investor_class,
        CASE WHEN regexp_full_match(replace(shares_offered, ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(replace(shares_offered, ',', '') AS DOUBLE) END AS shares_offered,
        CASE WHEN regexp_full_match(replace(shares_bid, ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(replace(shares_bid, ',', '') AS DOUBLE) END AS shares_bid,
        CASE WHEN regexp_full_match(replace(subscription, ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(replace(subscription, ',', '') AS DOUBLE) END AS subscription
    FROM bids_raw
)
WHERE investor_class IS NOT NULL
