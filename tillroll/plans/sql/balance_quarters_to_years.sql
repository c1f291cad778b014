-- uses: county_sector_years, county_sector_quarters
WITH RECURSIVE complete AS (
    SELECT county_name, year, naics, quarter, q.sales, a.sales AS annual
    FROM county_sector_quarters AS q JOIN county_sector_years AS a USING (county_name, year, naics)
    WHERE q.sales > 0 AND a.sales > 0
    QUALIFY count(*) OVER (PARTITION BY county_name, year, naics) = 4
), scaling AS (
    SELECT *,
           sum(sales) OVER (PARTITION BY county_name, year, quarter) / sum(sales) OVER one_table
               * sum(annual / 4) OVER one_table AS quarter_target,
           sales::DOUBLE AS balanced_sales, 0 AS step
    FROM complete
    WINDOW one_table AS (PARTITION BY county_name, year)
    UNION ALL
    -- Even steps scale the quarters, and odd steps the sectors.
    SELECT * REPLACE (
        balanced_sales * if(step % 2 = 0, quarter_target, annual) / sum(balanced_sales)
            OVER (PARTITION BY county_name, year, if(step % 2 = 0, quarter, naics))
            AS balanced_sales,
        step + 1 AS step)
    FROM scaling WHERE step < 40
)
SELECT county_name, year, naics, quarter, sales, balanced_sales FROM scaling WHERE step = 40
