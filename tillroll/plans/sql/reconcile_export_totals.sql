-- uses: build_sectors
SELECT datetyp, period_start, sum(sales)::BIGINT AS all_sales,
       sum(if(county_name IS NULL, sales, 0))::BIGINT AS no_county_sales,
       sum(if(county_name IS NOT NULL AND codes IS NULL, sales, 0))::BIGINT AS no_sector_sales,
       all_sales - no_county_sales - no_sector_sales AS labelled_sales
FROM stored_facts LEFT JOIN build_sectors ON codes = naics
WHERE datetyp IN ('A', 'Q') AND period_start IS NOT NULL
GROUP BY datetyp, period_start
