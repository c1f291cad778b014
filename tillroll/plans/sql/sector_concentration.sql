-- uses: location_sector_years
WITH sellers AS (
    SELECT *, sum(sales) OVER (PARTITION BY year, naics) AS total
    FROM location_sector_years WHERE sales > 0
), pairs AS (
    SELECT year, naics, sum(abs(a.sales - b.sales)) AS differences
    FROM sellers AS a JOIN sellers AS b USING (year, naics)
    GROUP BY ALL
)
SELECT year, naics, count(*) AS n_locations, max(sales / total) AS top_share,
       sum((sales / total) ** 2) AS hhi, differences / (2 * count(*) * total) AS gini
FROM sellers JOIN pairs USING (year, naics)
GROUP BY year, naics, differences, total
