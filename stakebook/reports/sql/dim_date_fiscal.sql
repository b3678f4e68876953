SELECT date, (year - (month < 4)::int)::int AS fiscal_year, ((quarter + 2) % 4 + 1)::int AS fiscal_quarter,
       make_date(year - (month < 4)::int, 4, 1) AS fiscal_year_start_date,
       make_date(year + (month >= 4)::int, 3, 31) AS fiscal_year_end_date,
       is_quarter_end AS is_fiscal_quarter_end, is_business_day,
       if(is_business_day, rank() OVER (PARTITION BY month_start_date, is_business_day ORDER BY date), NULL)::int
           AS business_day_seq
FROM dim_date
WHERE date IS NOT NULL
