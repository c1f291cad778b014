-- uses: stacked_series
SELECT x, series_idx, z,
       sum(y) FILTER (county = 'Statewide') AS statewide_sales,
       sum(y) FILTER (county <> 'Statewide') AS county_sales,
       statewide_sales - county_sales AS gap,
       count(*) - count(y) AS n_unreadable
FROM stacked_series
WHERE county IS NOT NULL AND x IS NOT NULL
GROUP BY x, series_idx, z
