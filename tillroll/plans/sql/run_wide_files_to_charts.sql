-- uses: stack_chart_files, csv_file_records, export_wide_table
WITH published AS (
    SELECT NULL::BIGINT AS file_id, dense_rank() OVER (ORDER BY year, county) AS record_no,
           series_idx, nullif(county, '') AS county, strptime(year, '%m/%d/%y')::DATE AS x,
           label AS z, coalesce(sales, 0) AS y, sum(y) OVER bar - y AS y0, sum(y) OVER bar AS y1
    FROM export_wide_table
    WINDOW bar AS (PARTITION BY year, county ORDER BY series_idx)
), menus AS (
    SELECT file_id AS sheet, county AS entry,
           row_number() OVER (PARTITION BY file_id ORDER BY min(record_no)) - 1 AS menu_pos
    FROM (SELECT file_id, record_no, county FROM published
          UNION ALL SELECT file_id, record_no, nullif(fields[2], '') FROM csv_file_records
          WHERE source = 'chart' AND record_no > 0)
    WHERE county IS NOT NULL GROUP BY file_id, county
), series AS (
    SELECT file_id, county, series_idx, z,
           list({x: x, y: y, y0: y0, caption: z || ' $' || floor(y / 1e9 + 0.5)::HUGEINT || 'B'}
                ORDER BY x, record_no) AS points,
           max(max(y1)) OVER (PARTITION BY file_id, county) AS y_max
    FROM (FROM published UNION ALL FROM stack_chart_files)
    WHERE x IS NOT NULL GROUP BY file_id, county, series_idx, z
)
SELECT file_id, county, series_idx, menu_pos, z, points, y_max,
       '$' || rtrim(rtrim((floor(y_max)::DECIMAL(28, 0) * 0.000000001)::VARCHAR, '0'), '.') || 'B'
           AS y_max_label
FROM series JOIN menus ON sheet IS NOT DISTINCT FROM file_id AND entry = county
