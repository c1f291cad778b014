-- The fully typed rows of each report's latest fetch, each once.
-- uses: typed_report_rows
SELECT *
FROM (SELECT DISTINCT * FROM typed_report_rows WHERE origin = 'slices'
      QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY location_seq))
WHERE sales IS NOT NULL AND units IS NOT NULL AND date IS NOT NULL AND naics IS NOT NULL
