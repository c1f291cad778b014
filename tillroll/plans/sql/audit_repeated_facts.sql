-- uses: figure_rows
SELECT location_id, datetyp, period_start, naics, count(*) AS n_rows,
       count(DISTINCT [sales, units]) AS n_values,
       last(sales ORDER BY loaded_at, sales, units) AS current_sales,
       (sum(sales) - current_sales)::BIGINT AS excess_sales
FROM figure_rows
GROUP BY location_id, datetyp, period_start, naics
HAVING count(*) > 1
