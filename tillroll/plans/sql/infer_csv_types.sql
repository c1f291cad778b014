-- uses: csv_file_records
WITH cells AS (
    SELECT source, file_id, record_no, (generate_subscripts(fields, 1) - 1)::INT AS col_pos,
           unnest(header) AS column_name, unnest(fields) AS field
    FROM csv_file_records WHERE len(fields) = len(header)
)
SELECT source, file_id, col_pos, column_name, count(text) AS n_values,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_or(regexp_matches(text, '^0[0-9]')) THEN 'string'
            WHEN bool_and(text SIMILAR TO '-?[0-9]{1,18}') THEN 'bigint'
            WHEN bool_and(text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, CASE WHEN record_no > 0 AND field <> '' THEN trim(field, ' ') END AS text
      FROM cells)
GROUP BY ALL
