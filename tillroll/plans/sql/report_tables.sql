-- Every report page with its header, the number of its five-cell data rows and its status.
-- uses: page_texts
WITH shapes AS (
    SELECT page_id,
           any_value(cells[1]) FILTER (kind = 'name') AS location_name,
           any_value(cells) FILTER (kind = 'report' AND row_no = 0) AS header,
           coalesce(min(row_no) FILTER (row_no > 0 AND len(cells) <> 5) - 1, max(row_no)) AS n_rows
    FROM page_texts WHERE kind IN ('report', 'name')
    GROUP BY page_id
)
SELECT page_id, location_seq, fetched_at, location_name, header, n_rows,
       coalesce(regexp_extract_all(url, '[?&]Location=([^&]*)', 1)[1], 'Statewide') AS location_id,
       regexp_extract_all(url, '[?&]Sumby=n([^&]*)', 1)[1] AS naicstyp,
       CASE WHEN contains(html, 'Runtime Error') THEN 'error'
            WHEN contains(html,
                 'That request does not appear to match any records in the database.') THEN 'empty'
            WHEN contains(html, 'Location: <span id="MainContent_lblLoc">')
                 AND len(header) = 5 AND list_unique(header) = 5 AND n_rows > 0
                 AND list_has_all(header, ['Year', 'NAICS', 'Total Taxable', 'Units'])
            THEN if(n_rows = 1, 'single_row', 'loaded')
            ELSE 'malformed' END AS status
FROM report_pages JOIN shapes USING (page_id)
