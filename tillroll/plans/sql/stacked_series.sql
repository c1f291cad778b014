-- uses: chart_segments
SELECT line_no, series_idx, county, x, z, y, y0, y1
FROM chart_segments
WHERE file_id IS NULL
