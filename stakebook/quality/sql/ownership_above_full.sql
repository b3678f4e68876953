SELECT fund_name, min(asof_date) AS first_date, max(asof_date) AS last_date, count(*) AS days_above, fund_size,
       max(committed) AS peak_committed, peak_committed::double / fund_size::double AS peak_ownership_pct
FROM fund_ownership
WHERE fund_size > 0 AND ceil(committed) > fund_size
GROUP BY fund_name, fund_size
