SELECT property_sk, count(*) AS n_rows
FROM listing_history
GROUP BY property_sk
HAVING count(property_sk) > 1
