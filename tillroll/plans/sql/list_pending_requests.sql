-- uses: discover_locations, report_tables
SELECT location_id, list_pos, count(page_id) AS n_attempts,
       last(status ORDER BY fetched_at, page_id) AS last_status
FROM (SELECT location_id, min(list_pos) AS list_pos FROM discover_locations GROUP BY ALL)
LEFT JOIN report_tables USING (location_id)
GROUP BY ALL
HAVING count(*) FILTER (status IN ('loaded', 'single_row', 'empty')) = 0
