-- uses: latest_figures
SELECT datetyp, date, naics,
       (sum(sales) FILTER (location_id = 'Statewide'))::BIGINT AS reported_sales,
       (sum(sales) FILTER (location_id <> 'Statewide'))::BIGINT AS location_sales,
       reported_sales - location_sales AS gap,
       count(*) FILTER (location_id <> 'Statewide' AND is_withheld) AS n_withheld
FROM latest_figures
GROUP BY datetyp, date, naics
