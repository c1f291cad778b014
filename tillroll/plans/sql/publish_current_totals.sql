-- uses: figure_rows, build_sectors
SELECT if(grouping(naics) = 0, 'sector', 'all') AS detail, datetyp, county_name,
       period_start AS date, naics, short_names,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM (SELECT * FROM figure_rows
      WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id, datetyp, period_start, naics
                  ORDER BY loaded_at DESC, sales DESC, units DESC, county_name DESC) = 1)
LEFT JOIN build_sectors ON codes = naics
GROUP BY datetyp, county_name, period_start, GROUPING SETS ((naics, short_names), ())
HAVING grouping(naics) = 1 OR short_names IS NOT NULL
