-- uses: typed_report_rows
SELECT location_id, location_name, county_name, datetyp, date AS period_start, naics_typ, naics,
       sales, units, is_withheld AS is_suppressed, fetched_at AS loaded_at
FROM typed_report_rows
WHERE origin = 'pages' AND location_id <> 'Statewide' AND sales IS NOT NULL AND units IS NOT NULL
