SELECT county_name, year(period_start)::INT AS year,
       (sum(sales) FILTER (datetyp = 'A'))::BIGINT AS annual_sales,
       (sum(sales) FILTER (datetyp = 'Q'))::BIGINT AS quarterly_sales,
       (count(DISTINCT quarter(period_start)) FILTER (datetyp = 'Q'))::INT AS n_quarters,
       CASE WHEN n_quarters = 4 THEN quarterly_sales - annual_sales END AS gap,
       CASE WHEN n_quarters = 4
            THEN sum(units) FILTER (datetyp = 'Q') / nullif(sum(units) FILTER (datetyp = 'A'), 0)
       END AS units_ratio
FROM stored_facts
WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY 1, 2
