-- uses: ingest_reports
SELECT location_seq, row_pos, page_id, year_label, naics, total_taxable, units, location_name,
       location_id, naicstyp
FROM ingest_reports JOIN report_pages USING (page_id, location_seq)
QUALIFY rank() OVER (PARTITION BY location_seq ORDER BY fetched_at DESC, page_id DESC) = 1
