-- uses: export_county_quarterly
SELECT date, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM export_county_quarterly
GROUP BY ALL
