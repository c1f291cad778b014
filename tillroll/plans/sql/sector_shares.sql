-- uses: county_sector_years
SELECT county_name, year, naics, sales,
       CASE WHEN county_total > 0 THEN sales / county_total END AS county_share,
       CASE WHEN state_total > 0 THEN sector_total / state_total END AS state_share,
       CASE WHEN state_share > 0 THEN county_share / state_share END AS location_quotient
FROM (SELECT *, sum(sales) OVER (PARTITION BY year, county_name) AS county_total,
             sum(sales) OVER (PARTITION BY year, naics) AS sector_total,
             sum(sales) OVER (PARTITION BY year) AS state_total
      FROM county_sector_years)
