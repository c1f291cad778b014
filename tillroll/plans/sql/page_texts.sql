-- Decoded texts: the cells of every table row, the options of every form (kind 'options') and the
-- location's name in every report (kind 'name').
-- uses: visible_pages, page_rows
WITH markup AS (
    SELECT * FROM page_rows
    UNION ALL
    SELECT 'options', page_id, 0,
           [regexp_extract(piece, '(?is)^(.*?)</option\s*>', 1)
            FOR piece IN regexp_split_to_array(html, '(?i)<option\b[^>]*>')[2:]
            IF regexp_matches(piece, '(?i)</option\s*>')]
    FROM visible_pages WHERE kind = 'form'
    UNION ALL
    SELECT 'name', page_id, 0,
           [regexp_extract(html, 'Location: <span id="MainContent_lblLoc">([^<]*)', 1)]
    FROM report_pages
)
SELECT kind, page_id, row_no,
       [coalesce(array_to_string(
            [CASE WHEN token SIMILAR TO '&#[0-9]+;' THEN chr(token[3:-2]::INT)
                  WHEN token SIMILAR TO '&#x[0-9a-fA-F]+;' THEN chr(('0' || token[3:-2])::INT)
                  WHEN token = '&amp;' THEN '&'
                  WHEN token = '&lt;' THEN '<'
                  WHEN token = '&gt;' THEN '>'
                  WHEN token = '&quot;' THEN '"'
                  WHEN token = '&nbsp;' THEN chr(160)
                  ELSE token END
             FOR token IN regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'),
                                             '&#?\w+;|[^&]+|&')], ''), '')
        FOR cell IN cells] AS cells
FROM markup
