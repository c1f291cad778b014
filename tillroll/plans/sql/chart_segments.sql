-- The stacked segments of the chart files and, with a null file_id, of the wide sheet.
-- uses: csv_file_records
WITH cells AS (
    SELECT file_id, record_no::BIGINT AS line_no, fields[1] AS year_text,
           nullif(fields[2], '') AS county, unnest(range(len(header[3:]))) AS series_idx,
           unnest(header[3:]) AS z, unnest(fields[3:len(header)]) AS cell
    FROM csv_file_records WHERE source = 'chart' AND record_no > 0
    UNION ALL
    SELECT NULL, line_no, year_text, county, unnest(range(19)),
           unnest(['advisory', 'agr_timber', 'back_office', 'building', 'bulk_dealers', 'care',
                   'civic', 'factories', 'haulage', 'inns', 'loans', 'leisure', 'media',
                   'other_public', 'power_water', 'quarrying', 'repairs', 'schooling', 'shops']),
           unnest([*COLUMNS(* EXCLUDE (line_no, year_text, county))])
    FROM wide_rows
), typed AS (
    SELECT file_id, line_no, series_idx::INT AS series_idx, county,
           CASE WHEN year_text SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'
                THEN try_strptime(year_text, '%m/%d/%y')::DATE END AS x,
           z,
           CASE WHEN coalesce(cell, '') SIMILAR TO ' *' THEN 0
                WHEN cell SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                THEN cell::DOUBLE END AS y
    FROM cells
)
SELECT *, y0 + y AS y1
FROM (SELECT *, coalesce(sum(y) OVER below, 0) AS y0
      FROM typed
      WINDOW below AS (PARTITION BY file_id, line_no ORDER BY series_idx
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
