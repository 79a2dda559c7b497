SELECT * EXCLUDE (country, coming_soon, contingent_type) FROM {{staged_legacy_with_extras}}
