SELECT location_id, naics, count(*)::INT AS n_years, max(year) AS last_year,
       exp(regr_slope(ln(sales), year)) AS growth_factor,
       exp(regr_intercept(ln(sales), year) + regr_slope(ln(sales), year) * (max(year) + 1))
           AS next_sales
FROM (SELECT location_id, naics, year(period_start)::INT AS year,
             last(sales ORDER BY loaded_at, sales) AS sales
      FROM stored_facts
      WHERE datetyp = 'A' AND NOT is_suppressed AND naics IS NOT NULL AND period_start IS NOT NULL
      GROUP BY ALL)
WHERE sales > 0
GROUP BY ALL
HAVING count(*) >= 3
