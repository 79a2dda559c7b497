SELECT unnest(range(min(snapshot_date), max(snapshot_date) + 1, INTERVAL 1 DAY))::DATE AS date_day
FROM listing_history
