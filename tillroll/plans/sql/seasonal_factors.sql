-- uses: county_sector_quarters
SELECT county_name, naics, quarter, count(*)::INT AS n_years, avg(factor) AS factor
FROM (SELECT *, 4 * (sales / sum(sales) OVER one_year) AS factor
      FROM county_sector_quarters WHERE sales > 0
      WINDOW one_year AS (PARTITION BY county_name, naics, year)
      QUALIFY count(*) OVER one_year = 4)
GROUP BY ALL
