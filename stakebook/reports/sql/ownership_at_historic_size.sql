SELECT v.fund_name, valuation_date, committed, o.fund_size AS latest_size, h.fund_size AS historic_size,
       ownership_pct AS ownership_latest, committed::double / nullif(h.fund_size, 0)::double AS ownership_historic
FROM fund_valuation_windows v
ASOF JOIN fund_ownership o ON v.fund_name = o.fund_name AND v.valuation_date >= o.asof_date
LEFT JOIN fund_size_history h
  ON h.fund_name = v.fund_name AND valid_from <= valuation_date AND valuation_date < coalesce(valid_to, 'infinity')
