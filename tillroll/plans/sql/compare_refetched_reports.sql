-- uses: ingest_reports, report_tables
WITH pairs AS (
    SELECT page_id,
           lag(page_id) OVER (PARTITION BY location_seq ORDER BY fetched_at, page_id)
               AS previous_page_id
    FROM report_tables WHERE status = 'loaded'
    QUALIFY previous_page_id IS NOT NULL
), cells AS (
    SELECT page_id AS page, year_label, naics, total_taxable, units FROM ingest_reports
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY page_id, year_label, naics)
)
SELECT page_id, year_label, naics, previous_page_id,
       CASE WHEN earlier.page IS NULL THEN 'added'
            WHEN later.page IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       earlier.total_taxable AS old_taxable, later.total_taxable AS new_taxable,
       earlier.units AS old_units, later.units AS new_units
FROM (SELECT * FROM pairs JOIN cells ON page = previous_page_id) AS earlier
FULL JOIN (SELECT * FROM pairs JOIN cells ON page = page_id) AS later
    USING (page_id, previous_page_id, year_label, naics)
WHERE old_taxable IS DISTINCT FROM new_taxable OR old_units IS DISTINCT FROM new_units
