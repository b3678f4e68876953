WITH quarters AS (
    SELECT fund_name, period_return AS own, median(period_return) OVER (PARTITION BY end_date) AS market
    FROM fund_period_returns
    WHERE period_return IS NOT NULL AND quarter(start_date) <> quarter(start_date + 1)
      AND end_date = last_day(start_date + INTERVAL 3 MONTH)
)
SELECT fund_name, count(*) AS periods, regr_intercept(own, market) AS alpha, regr_slope(own, market) AS beta,
       if(count(DISTINCT own) > 1, corr(own, market) ^ 2, NULL) AS r_squared
FROM quarters
GROUP BY fund_name
HAVING count(*) >= 6 AND count(DISTINCT market) > 1
