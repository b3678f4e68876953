WITH period_days AS (
    SELECT fund_name, start_date AS period, period_return, end_date - start_date AS length,
           start_date + unnest(generate_series(1, end_date - start_date))::int AS day
    FROM fund_period_returns
    WHERE end_date <= DATE '2024-12-31'
),
parts AS (
    SELECT fund_name, year(day)::int AS year, min(day) AS first_day, max(day) AS last_day,
           CASE WHEN period_return >= -1 OR count(*) = length
                THEN pow(1 + period_return, count(*) / length) END AS growth
    FROM period_days
    GROUP BY fund_name, year, period, period_return, length
)
SELECT fund_name, year, min(first_day) - 1 AS start_date, max(last_day) AS end_date, count(*) AS periods,
       list_reduce(list(growth ORDER BY last_day), lambda so_far, next: so_far * next) - 1 AS time_weighted_return,
       end_date - start_date = dayofyear(make_date(year, 12, 31)) AS whole_year
FROM parts
GROUP BY 1, 2
