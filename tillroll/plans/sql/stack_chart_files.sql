-- uses: chart_segments
SELECT file_id, line_no::INT AS record_no, series_idx, county, x, z, y, y0, y1
FROM chart_segments
WHERE file_id IS NOT NULL
