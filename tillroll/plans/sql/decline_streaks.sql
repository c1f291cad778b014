WITH RECURSIVE years AS (
    SELECT location_id, year(period_start)::INT AS year, sum(sales)::BIGINT AS sales
    FROM stored_facts WHERE datetyp = 'A' AND period_start IS NOT NULL
    GROUP BY ALL
), declines AS (
    SELECT y.location_id, y.year, p.sales AS sales_before, y.sales
    FROM years AS y JOIN years AS p ON p.location_id = y.location_id AND p.year = y.year - 1
    WHERE y.sales < p.sales
), runs AS (
    SELECT location_id, year AS first_year, year AS last_year, sales_before, sales AS sales_after
    FROM declines AS d
    ANTI JOIN declines AS p ON p.location_id = d.location_id AND p.year = d.year - 1
    UNION ALL
    SELECT r.location_id, first_year, d.year, r.sales_before, d.sales
    FROM runs AS r JOIN declines AS d ON d.location_id = r.location_id AND d.year = last_year + 1
)
SELECT * FROM runs
WHERE last_year > first_year
QUALIFY last_year = max(last_year) OVER (PARTITION BY location_id, first_year)
