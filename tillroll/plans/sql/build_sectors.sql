-- uses: page_texts
WITH listed AS (
    SELECT row_no, cells[1] AS code, cells[2] AS names
    FROM page_texts
    WHERE kind = 'sector' AND row_no BETWEEN 1 AND 20
      AND page_id = (SELECT max(page_id) FROM page_texts WHERE kind = 'sector' AND row_no = 20)
), entries AS (
    SELECT row_no, unnest(generate_series(code[:2]::INT, code[-2:]::INT))::INT AS codes, names
    FROM listed WHERE code SIMILAR TO '[0-9]{2}(-[0-9]{2})?' AND names IS NOT NULL
    UNION ALL SELECT 21, 99, 'Other Govmt.'
)
SELECT codes, names, coalesce(short_name, names) AS short_names
FROM entries LEFT JOIN sector_labels ON long_name = names
QUALIFY row_no = min(row_no) OVER (PARTITION BY codes)
ORDER BY codes
