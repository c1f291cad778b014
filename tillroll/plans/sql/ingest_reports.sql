-- uses: page_texts, report_tables
SELECT page_id, (row_no - 1)::INT AS row_pos, location_seq,
       cells[list_position(header, 'Year')] AS year_label,
       cells[list_position(header, 'NAICS')] AS naics,
       cells[list_position(header, 'Total Taxable')] AS total_taxable,
       cells[list_position(header, 'Units')] AS units,
       location_name, location_id, naicstyp
FROM report_tables JOIN page_texts USING (page_id)
WHERE status = 'loaded' AND kind = 'report' AND row_no BETWEEN 1 AND n_rows
