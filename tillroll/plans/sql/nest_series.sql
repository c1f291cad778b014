-- uses: stacked_series
SELECT county, z, series_idx, list({'x': x, 'y': y, 'y0': y0} ORDER BY x, line_no) AS points
FROM stacked_series
WHERE county IS NOT NULL AND x IS NOT NULL
GROUP BY ALL
