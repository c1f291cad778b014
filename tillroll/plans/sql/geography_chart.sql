-- uses: stacked_series
SELECT (dense_rank() OVER (ORDER BY x, line_no) - 1)::INT AS bar_pos, series_idx, line_no, x,
       year(x)::VARCHAR AS year_label, z, y, y0, y1
FROM stacked_series
WHERE county = 'Orvenmark County' AND x IS NOT NULL
