-- The closed table rows of every page, numbered from 0, each with the markup of its closed cells.
-- uses: visible_pages
WITH closed AS (
    SELECT kind, page_id,
           [regexp_extract(piece, '(?is)^(.*?)</tr\s*>', 1)
            FOR piece IN regexp_split_to_array(html, '(?i)<tr\b[^>]*>')[2:]
            IF regexp_matches(piece, '(?i)</tr\s*>')] AS table_rows
    FROM visible_pages
), numbered AS (
    SELECT kind, page_id, generate_subscripts(table_rows, 1) - 1 AS row_no,
           unnest(table_rows) AS markup
    FROM closed
)
SELECT kind, page_id, row_no,
       [regexp_extract(piece, '(?is)^(.*?)</t[dh]\s*>', 1)
        FOR piece IN regexp_split_to_array(markup, '(?i)<t[dh]\b[^>]*>')[2:]
        IF regexp_matches(piece, '(?i)</t[dh]\s*>')] AS cells
FROM numbered
