-- uses: compile_slice_files, fill_counties_across_files, build_sectors
WITH facts AS (
    SELECT county_name,
           CASE WHEN year_label SIMILAR TO '[0-9]{4} Quarter [1-4]' THEN 'Q'
                WHEN regexp_matches(year_label, '^[0-9]{4} Annual') THEN 'A' END AS datetyp,
           CASE datetyp WHEN 'Q' THEN make_date(year_label[:4]::INT, year_label[-1]::INT * 3 - 2, 1)
                        WHEN 'A' THEN make_date(year_label[:4]::INT, 1, 1) END AS date,
           CASE WHEN naics SIMILAR TO ' *[0-9]{1,9} *' THEN naics::INT END AS naics,
           trim(translate(total_taxable, 'D$,', '0'), ' ') AS sales_text,
           trim(translate(units, 'D$,', '0'), ' ') AS units_text
    FROM compile_slice_files JOIN fill_counties_across_files USING (slice_no, record_no)
)
SELECT if(grouping(county_name) = 0, 'county', 'state') AS scope,
       if(grouping(naics) = 0, 'sector', 'all') AS detail, datetyp, county_name, date, naics,
       short_names, sum(sales_text::BIGINT)::BIGINT AS sales,
       sum(units_text::BIGINT)::BIGINT AS units
FROM facts LEFT JOIN build_sectors ON codes = naics
WHERE date IS NOT NULL AND county_name IS NOT NULL
  AND sales_text SIMILAR TO '-?[0-9]{1,18}' AND units_text SIMILAR TO '-?[0-9]{1,18}'
GROUP BY datetyp, date, ROLLUP (county_name), GROUPING SETS ((naics, short_names), ())
HAVING detail = 'all' OR short_names IS NOT NULL AND (scope = 'county' OR datetyp = 'A')
