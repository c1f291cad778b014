-- uses: discover_locations
SELECT page_id, len(codes)::INT AS n_locations, codes[:5] AS first_five
FROM (SELECT page_id,
             list_append(list(location_id ORDER BY pos) FILTER (pos IS NOT NULL), 'Statewide')
                 AS codes
      FROM form_pages LEFT JOIN discover_locations USING (page_id)
      GROUP BY page_id)
