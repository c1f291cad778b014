-- uses: extract_form_options, report_tables
WITH entries AS (
    SELECT 'listed' AS list, page_id AS major, pos AS minor, option_text[:4] AS location_id,
           if(contains(option_text, ' - '), option_text[instr(option_text, ' - ') + 3:], '') AS name
    FROM extract_form_options WHERE pos BETWEEN 68 AND 408
    UNION ALL
    SELECT 'loaded', location_seq, page_id, location_id, location_name
    FROM report_tables WHERE status = 'loaded' AND location_id <> 'Statewide'
), filled AS (
    SELECT *,
           last_value(CASE WHEN contains(name, 'Unincorporated')
                           THEN replace(name, 'Unincorporated ', '') END IGNORE NULLS)
               OVER (PARTITION BY list ORDER BY major, minor) AS county,
           row_number() OVER (PARTITION BY list, location_id ORDER BY major, minor) AS entry_no
    FROM entries
)
SELECT loaded.minor AS page_id, location_id, listed.county AS listed_county,
       loaded.county AS loaded_county
FROM filled AS listed JOIN filled AS loaded USING (location_id)
WHERE listed.list = 'listed' AND listed.entry_no = 1 AND loaded.list = 'loaded'
  AND listed.county IS DISTINCT FROM loaded.county
