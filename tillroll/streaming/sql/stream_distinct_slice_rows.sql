SELECT DISTINCT location_seq, fetched_at, row_pos, year_label, naics, description, total_taxable,
       units, location_name, location_id, naicstyp
FROM slice_rows
