-- uses: page_texts
WITH data_rows AS (
    SELECT page_id, body.row_no, top.cells AS headers, body.cells
    FROM page_texts AS top JOIN page_texts AS body USING (kind, page_id)
    WHERE kind = 'report' AND top.row_no = 0 AND body.row_no > 0
    QUALIFY bool_and(len(body.cells) = len(top.cells))
            OVER (PARTITION BY page_id ORDER BY body.row_no)
)
SELECT page_id, (row_no - 1)::INT AS row_pos, (generate_subscripts(cells, 1) - 1)::INT AS col_pos,
       unnest(headers) AS header, unnest(cells) AS cell_text
FROM data_rows
