-- uses: report_tables
SELECT page_id, location_id, status,
       if(status IN ('loaded', 'single_row'), n_rows, 0)::INT AS n_rows
FROM report_tables
