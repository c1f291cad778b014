SELECT year(period_start)::INT AS year, naics, count(*) AS n_values,
       quantile_cont(sales / units, 0.25) AS q1,
       quantile_cont(sales / units, 0.5) AS median,
       quantile_cont(sales / units, 0.75) AS q3
FROM stored_facts
WHERE datetyp = 'A' AND NOT is_suppressed AND units > 0 AND naics IS NOT NULL
  AND period_start IS NOT NULL
GROUP BY ALL
