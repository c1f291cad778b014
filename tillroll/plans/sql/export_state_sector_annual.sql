-- uses: export_county_sector_annual
SELECT naics, short_names, date, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM export_county_sector_annual
GROUP BY ALL
