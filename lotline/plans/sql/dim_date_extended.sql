SELECT
    strftime(date_day, '%Y%m%d')::INT AS date_id,
    date_day,
    isodow(date_day)::INT AS day_of_week,
    dayname(date_day) AS day_of_week_name,
    day(date_day)::INT AS day_of_month,
    month(date_day)::INT AS cal_month,
    monthname(date_day) AS cal_month_name,
    quarter(date_day)::INT AS cal_quarter,
    year(date_day)::INT AS cal_year,
    day_of_week IN (6, 7) AS is_weekend,
    if(cal_month >= 7, cal_year + 1, cal_year) AS fiscal_year,
    [3, 4, 1, 2][cal_quarter] AS fiscal_quarter
FROM {{calendar_days}}
