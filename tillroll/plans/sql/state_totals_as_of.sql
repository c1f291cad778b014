-- uses: figure_rows
SELECT as_of, datetyp, period_start, count(*) AS n_figures,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM (SELECT *
      FROM figure_rows
      JOIN (SELECT make_date(range, 1, 1) AS as_of FROM range(2006, 2020)) ON loaded_at < as_of
      WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY as_of, location_id, datetyp, period_start, naics
                                 ORDER BY loaded_at DESC, sales DESC, units DESC) = 1)
GROUP BY ALL
