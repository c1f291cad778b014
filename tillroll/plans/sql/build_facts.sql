-- uses: typed_report_rows, build_sectors
SELECT typed_report_rows.* EXCLUDE (origin, is_withheld), short_names
FROM typed_report_rows LEFT JOIN build_sectors ON codes = naics
WHERE origin = 'slices' AND location_id <> 'Statewide' AND sales IS NOT NULL AND units IS NOT NULL
