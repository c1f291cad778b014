-- The fields of every record of the slice and chart files, beside its file's header (record 0).
WITH documents AS (
    SELECT source, file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM (SELECT 'slice' AS source, slice_no AS file_id, csv_text FROM slice_files
          UNION ALL SELECT 'chart', file_id, csv_text FROM chart_files)
), split AS (
    SELECT source, file_id, record_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM (SELECT source, file_id, (generate_subscripts(records, 1) - 1)::INT AS record_no,
                 unnest(records) AS record
          FROM documents)
)
SELECT source, file_id, body.record_no, top.fields AS header, body.fields
FROM split AS top JOIN split AS body USING (source, file_id)
WHERE top.record_no = 0
