-- uses: export_county_annual
SELECT date, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM export_county_annual
GROUP BY ALL
