-- uses: page_texts
SELECT page_id, (generate_subscripts(cells, 1) - 1)::INT AS pos, unnest(cells) AS option_text
FROM page_texts
WHERE kind = 'options'
