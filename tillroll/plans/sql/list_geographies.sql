SELECT county, min(line_no) AS first_line_no,
       row_number() OVER (ORDER BY min(line_no)) - 1 AS menu_pos
FROM wide_rows
WHERE county IS NOT NULL
GROUP BY county
