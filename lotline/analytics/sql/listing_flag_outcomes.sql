SELECT
    flag_name,
    CASE flag WHEN true THEN 'true' WHEN false THEN 'false' ELSE 'unknown' END AS flag_value,
    count(*) AS properties,
    count(days_to_deal) AS deals,
    median(days_to_deal::DOUBLE) AS median_days_to_deal
FROM (
    SELECT *, least(list_min(pending_ages), list_min(sold_ages)) AS days_to_deal
    FROM {{listing_starts}}
) UNPIVOT INCLUDE NULLS (
    flag FOR flag_name IN (has_3d_model, has_image, has_video, is_fsba, is_open_house)
)
GROUP BY ALL
