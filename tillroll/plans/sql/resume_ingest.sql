-- uses: report_tables
SELECT page_id, if(fetched_at < TIMESTAMP '2018-09-13', 1, 2) AS run_no, status,
       if(status = 'loaded', n_rows, 0) AS n_stored
FROM report_tables
