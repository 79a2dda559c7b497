WITH parts AS (
    SELECT
        row_id,
        regexp_extract(date_price_changed, '^ *(\d+)(?:\.(\d+))? *$', ['whole', 'part']) AS millis
    FROM raw_listings
),
instants AS (
    SELECT row_id, try_cast(nullif(millis.whole, '') || rpad(millis.part, 3, '0') AS BIGINT) AS us
    FROM parts
)
SELECT row_id, make_timestamptz(if(us < 253402300800000000, us, NULL)) AS date_price_changed_at
FROM instants
