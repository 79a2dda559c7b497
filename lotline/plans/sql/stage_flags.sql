WITH stated AS (
    SELECT
        row_id,
        lower(listing_sub_type) AS subtype,
        MAP {
            'true': true, 't': true, '1': true, 'yes': true, 'y': true,
            'false': false, 'f': false, '0': false, 'no': false, 'n': false
        }[lower(trim(COLUMNS('^(has_3d_model|has_image|has_video|is_fsba|is_open_house)$'), ' '))]
    FROM raw_listings
)
-- In the subtype a token need not end a word, so its first character decides.
SELECT
    row_id,
    has_3d_model,
    has_image,
    has_video,
    coalesce(is_fsba, CASE
        WHEN regexp_matches(subtype, 'is_fsba[^a-z0-9]*[t1y]') THEN true
        WHEN regexp_matches(subtype, 'is_fsba[^a-z0-9]*[f0n]') THEN false
    END) AS is_fsba,
    coalesce(is_open_house, CASE
        WHEN regexp_matches(subtype, 'is_openhouse[^a-z0-9]*[t1y]') THEN true
        WHEN regexp_matches(subtype, 'is_openhouse[^a-z0-9]*[f0n]') THEN false
    END) AS is_open_house
FROM stated
