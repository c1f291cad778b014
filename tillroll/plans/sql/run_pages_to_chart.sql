-- uses: typed_report_rows, build_sectors
WITH totals AS (
    SELECT coalesce(county_name, 'Statewide') AS county, date AS x, short_names AS z,
           sum(sales) AS sales
    FROM typed_report_rows JOIN build_sectors ON codes = naics
    WHERE origin = 'pages' AND location_id <> 'Statewide' AND county_name <> 'Statewide'
      AND datetyp = 'A' AND date IS NOT NULL AND sales IS NOT NULL AND units IS NOT NULL
    GROUP BY date, short_names, ROLLUP (county_name)
), series AS (
    SELECT z, (row_number() OVER (ORDER BY z) - 1)::INT AS series_idx FROM totals GROUP BY z
), points AS (
    SELECT county, x, z, series_idx, coalesce(sales, 0)::DOUBLE AS y
    FROM (SELECT DISTINCT county, x FROM totals) CROSS JOIN series
    LEFT JOIN totals USING (county, x, z)
)
SELECT *, sum(y) OVER bar - y AS y0, sum(y) OVER bar AS y1
FROM points
WINDOW bar AS (PARTITION BY county, x ORDER BY series_idx)
