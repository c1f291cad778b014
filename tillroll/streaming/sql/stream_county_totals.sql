-- uses: figure_rows
SELECT county_name, datetyp, period_start, count(*) AS n_figures,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM (SELECT * FROM figure_rows
      WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id, datetyp, period_start, naics
                  ORDER BY loaded_at DESC, sales DESC, units DESC, county_name DESC) = 1)
GROUP BY ALL
