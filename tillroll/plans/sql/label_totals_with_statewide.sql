-- uses: export_county_sector_annual
SELECT false AS is_subtotal, county_name, short_names, date,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM export_county_sector_annual GROUP BY ALL
UNION ALL
SELECT true, 'Statewide', short_names, date, sum(sales)::BIGINT, sum(units)::BIGINT
FROM export_county_sector_annual GROUP BY ALL
