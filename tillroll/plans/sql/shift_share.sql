-- uses: county_sector_years
WITH cells AS (SELECT * FROM county_sector_years WHERE sales > 0),
counties AS (SELECT county_name, year, sum(sales)::BIGINT AS sales FROM cells GROUP BY ALL),
sectors AS (SELECT naics, year, sum(sales) AS sales FROM cells GROUP BY ALL),
state AS (SELECT year, sum(sales) AS sales FROM cells GROUP BY ALL)
SELECT c.county_name, c.year, sum(p.sales)::BIGINT AS prior_sales,
       sum(p.sales * (state_now.sales / state_then.sales)) AS at_state_growth,
       sum(p.sales * (coalesce(sector_now.sales, 0) / sector_then.sales)) AS at_sector_growth,
       c.sales
FROM counties AS c
JOIN cells AS p ON p.county_name = c.county_name AND p.year = c.year - 1
JOIN state AS state_now ON state_now.year = c.year
JOIN state AS state_then ON state_then.year = p.year
JOIN sectors AS sector_then ON sector_then.naics = p.naics AND sector_then.year = p.year
LEFT JOIN sectors AS sector_now ON sector_now.naics = p.naics AND sector_now.year = c.year
GROUP BY c.county_name, c.year, c.sales
