-- uses: export_county_sector_annual
WITH cells AS (
    SELECT year, coalesce(county_name, 'Statewide') AS county, short_names AS label,
           sum(sales)::DOUBLE AS sales
    FROM (SELECT *, strftime(date, '%m/%d/%y') AS year FROM export_county_sector_annual)
    WHERE county_name <> 'Statewide'
    GROUP BY year, short_names, ROLLUP (county_name)
), series AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS series_idx
    FROM cells GROUP BY label
)
SELECT year, county, label, series_idx, sales
FROM (SELECT DISTINCT year, county FROM cells) CROSS JOIN series
LEFT JOIN cells USING (year, county, label)
