-- uses: typed_report_rows
WITH closings AS (
    SELECT DISTINCT location_seq AS run_seq FROM slice_rows WHERE location_id = 'Statewide'
), figures AS (
    SELECT *, location_id = 'Statewide' AS is_state, sales IS NULL OR units IS NULL AS is_lost
    FROM (SELECT DISTINCT * FROM typed_report_rows WHERE origin = 'slices'
          QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY location_seq))
    ASOF LEFT JOIN closings ON location_seq <= run_seq
    WHERE date IS NOT NULL AND naics IS NOT NULL
), gaps AS (
    SELECT run_seq, datetyp, date, naics,
           sum(sales) FILTER (is_state AND NOT is_lost)
               - sum(sales) FILTER (NOT is_state AND NOT is_lost) AS gap,
           count(*) FILTER (is_lost AND NOT is_state) AS n_lost_rows
    FROM figures GROUP BY ALL
)
SELECT location_seq, row_pos, location_id, county_name, run_seq, datetyp, date, naics,
       if(gap < 0, 0, gap)::DOUBLE * greatest(units, 1)
           / sum(greatest(units, 1)) OVER (PARTITION BY run_seq, datetyp, date, naics)
           AS allocated_sales,
       n_lost_rows
FROM figures LEFT JOIN gaps USING (run_seq, datetyp, date, naics)
WHERE is_withheld AND NOT is_lost AND NOT is_state
