-- uses: figure_rows, typed_report_rows
SELECT location_id, datetyp, period_start, naics, county_name, sales, units, loaded_at,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN bool_and(is_new) OVER figure THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS is_new FROM figure_rows
      UNION ALL BY NAME
      SELECT *, date AS period_start, fetched_at AS loaded_at, true AS is_new
      FROM typed_report_rows
      WHERE origin = 'slices' AND location_id <> 'Statewide' AND sales IS NOT NULL
        AND units IS NOT NULL AND date IS NOT NULL AND naics IS NOT NULL)
WINDOW figure AS (PARTITION BY location_id, datetyp, period_start, naics)
QUALIFY row_number() OVER (figure ORDER BY loaded_at DESC, is_new DESC, sales DESC, units DESC,
                                           county_name DESC NULLS LAST) = 1
