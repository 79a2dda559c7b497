SELECT
    row_id,
    coalesce(trim(street_address, ' '), pieces[1]) AS street_address,
    coalesce(nullif(trim(city, ' '), ''), pieces[2]) AS city,
    coalesce(nullif(trim(state, ' '), ''), nullif(string_split(pieces[3], ' ')[1], '')) AS state,
    coalesce(nullif(trim(zip_code, ' '), ''), nullif(string_split(pieces[3], ' ')[2], ''))
        AS zip_code
FROM (SELECT *, string_split(trim(address, ' '), ', ') AS pieces FROM raw_listings)
