-- uses: csv_file_records
SELECT file_id AS slice_no, record_no,
       nullif(fields[list_position(header, 'Year')], '') AS year_label,
       nullif(fields[list_position(header, 'NAICS')], '') AS naics,
       nullif(fields[list_position(header, 'Total Taxable')], '') AS total_taxable,
       nullif(fields[list_position(header, 'Units')], '') AS units,
       nullif(fields[list_position(header, 'location_name')], '') AS location_name,
       nullif(fields[list_position(header, 'location_id')], '') AS location_id,
       nullif(fields[list_position(header, 'naicstyp')], '') AS naicstyp
FROM csv_file_records
WHERE source = 'slice' AND record_no > 0 AND len(fields) = len(header)
