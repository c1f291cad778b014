-- uses: extract_form_options
SELECT row_number() OVER (ORDER BY page_id NULLS LAST, pos) - 1 AS list_pos, *
FROM (SELECT option_text[:4] AS location_id, page_id, pos
      FROM extract_form_options WHERE pos BETWEEN 68 AND 408
      UNION ALL SELECT 'Statewide', NULL, NULL)
