SELECT
    date_trunc('month', snapshot_date)::DATE AS cohort_month,
    count(*) AS listed,
    count(pending_ages) AS reached_pending,
    count(*) FILTER (list_max(sold_ages) > list_min(pending_ages)) AS sold_after_pending,
    count(*) FILTER (list_min(sold_ages) <= 30) AS sold_in_30,
    count(*) FILTER (list_min(sold_ages) <= 60) AS sold_in_60,
    count(*) FILTER (list_min(sold_ages) <= 90) AS sold_in_90
FROM {{listing_starts}}
GROUP BY ALL
