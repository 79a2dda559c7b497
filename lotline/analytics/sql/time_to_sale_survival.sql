WITH endings AS (
    SELECT
        property_type,
        coalesce(list_min(sold_ages), last_age, 0)::INT AS duration_days,
        count(sold_ages) AS sold,
        count(*) - count(sold_ages) AS censored
    FROM {{listing_starts}}
    GROUP BY ALL
),
risks AS (
    SELECT *, (
        SELECT sum(longer.sold + longer.censored)::BIGINT
        FROM endings AS longer
        WHERE longer.property_type IS NOT DISTINCT FROM endings.property_type
            AND longer.duration_days >= endings.duration_days
    ) AS at_risk
    FROM endings
)
SELECT
    property_type, duration_days, at_risk, sold, censored,
    product(1 - sold / at_risk) OVER (PARTITION BY property_type ORDER BY duration_days)
        AS unsold_share
FROM risks
