WITH ranked AS (
    SELECT *, rank() OVER by_sales AS place, sum(sales) OVER by_sales AS so_far,
           sum(sales) OVER (PARTITION BY year) AS total
    FROM (SELECT year(period_start)::INT AS year, county_name, sum(sales)::BIGINT AS sales
          FROM stored_facts
          WHERE datetyp = 'A' AND county_name IS NOT NULL AND period_start IS NOT NULL
          GROUP BY ALL)
    WINDOW by_sales AS (PARTITION BY year ORDER BY sales DESC)
)
SELECT r.year, r.county_name, r.sales, r.place, prior.place - r.place AS places_gained,
       CASE WHEN r.total > 0 THEN r.so_far / r.total END AS cumulative_share
FROM ranked AS r
LEFT JOIN ranked AS prior ON prior.county_name = r.county_name AND prior.year = r.year - 1
