SELECT
    date_day, year(date_day)::INT AS year, month(date_day)::INT AS month, day(date_day)::INT AS day
FROM {{calendar_days}}
