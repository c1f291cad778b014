-- Raw rows with typed cells and counties, still with Statewide rows and invalid measures. Origin
-- 'slices' is slice_rows; origin 'pages' is the newest loaded page of each location.
-- uses: ingest_reports
WITH newest AS (
    SELECT ingest_reports.*, fetched_at
    FROM ingest_reports JOIN report_pages USING (page_id, location_seq)
    QUALIFY rank() OVER (PARTITION BY location_seq ORDER BY fetched_at DESC, page_id DESC) = 1
), cleaned AS (
    SELECT * REPLACE (replace(replace(location_name, '<', ''), '/span>', '') AS location_name),
           trim(translate(total_taxable, 'D$,', '0'), ' ') AS sales_text,
           trim(translate(units, 'D$,', '0'), ' ') AS units_text
    FROM (SELECT 'slices' AS origin, * FROM slice_rows
          UNION ALL BY NAME SELECT 'pages' AS origin, * FROM newest)
), anchors AS (
    SELECT origin, location_seq, max(replace(location_name, 'Unincorporated ', '')) AS county_name
    FROM cleaned WHERE location_id <> 'Statewide' AND contains(location_name, 'Unincorporated')
    GROUP BY ALL
)
SELECT origin, location_seq, row_pos, fetched_at, 'WA' AS state, location_name, location_id,
       county_name,
       CASE WHEN year_label SIMILAR TO '[0-9]{4} Quarter [1-4]' THEN 'Q'
            WHEN regexp_matches(year_label, '^[0-9]{4} Annual') THEN 'A'
            ELSE year_label END AS datetyp,
       CASE WHEN year_label SIMILAR TO '[0-9]{4} Quarter [1-4]'
            THEN make_date(year_label[:4]::INT, year_label[-1]::INT * 3 - 2, 1)
            WHEN regexp_matches(year_label, '^[0-9]{4} Annual')
            THEN make_date(year_label[:4]::INT, 1, 1) END AS date,
       CASE WHEN naicstyp SIMILAR TO ' *[0-9]{1,9} *' THEN naicstyp::INT END AS naics_typ,
       CASE WHEN naics SIMILAR TO ' *[0-9]{1,9} *' THEN naics::INT END AS naics,
       CASE WHEN sales_text SIMILAR TO '-?[0-9]{1,18}' THEN sales_text::BIGINT END AS sales,
       CASE WHEN units_text SIMILAR TO '-?[0-9]{1,18}' THEN units_text::BIGINT END AS units,
       trim(total_taxable, ' ') = 'D' AS is_withheld
FROM cleaned ASOF LEFT JOIN anchors USING (origin, location_seq)
