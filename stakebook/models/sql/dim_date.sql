WITH days AS (
    SELECT md5(date::varchar) AS date_key, strftime(date, '%Y%m%d')::int AS date_id, date,
           year(date)::int AS year, quarter(date)::int AS quarter, month(date)::int AS month,
           day(date)::int AS day_of_month, week(date)::int AS iso_week, isodow(date)::int AS iso_dow,
           date_trunc('week', date)::date AS week_monday,
           min(date) OVER in_month AS month_start_date, max(date) OVER in_month AS month_end_date,
           min(date) OVER in_quarter AS quarter_start_date, max(date) OVER in_quarter AS quarter_end_date,
           min(date) OVER in_year AS year_start_date, max(date) OVER in_year AS year_end_date,
           date::varchar IN (SELECT trim(holiday_date, ' ') FROM holidays WHERE holiday_date IS NOT NULL) AS listed
    FROM calendar_dates
    WINDOW in_month AS (PARTITION BY year(date), month(date)),
           in_quarter AS (PARTITION BY year(date), quarter(date)),
           in_year AS (PARTITION BY year(date))
)
SELECT * EXCLUDE (listed),
       year AS fiscal_year, quarter AS fiscal_quarter,
       year_start_date AS fiscal_year_start_date, year_end_date AS fiscal_year_end_date,
       date = month_end_date AS is_month_end, date = quarter_end_date AS is_quarter_end,
       is_month_end AS is_fiscal_month_end, is_quarter_end AS is_fiscal_quarter_end,
       iso_dow > 5 AS is_weekend, listed AS is_holiday, NOT (is_weekend OR listed) AS is_business_day,
       if(is_business_day, day_of_month, NULL) AS business_day_of_month,
       date = max(date) FILTER (iso_dow <= 5 AND NOT listed) OVER (PARTITION BY month_start_date)
           AS is_last_business_day_of_month
FROM days
UNION ALL BY NAME
SELECT '_UNKNOWN' AS date_key, -1 AS date_id, false AS is_month_end, false AS is_quarter_end,
       false AS is_fiscal_month_end, false AS is_fiscal_quarter_end, false AS is_weekend, false AS is_holiday,
       false AS is_business_day, false AS is_last_business_day_of_month
