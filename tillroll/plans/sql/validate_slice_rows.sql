SELECT location_seq, fetched_at, row_pos, field, raw_value, count(*) AS n_copies
FROM (SELECT location_seq, fetched_at, row_pos,
             unnest(['total_taxable', 'units', 'naics', 'year_label']) AS field,
             unnest([total_taxable, units, naics, year_label]) AS raw_value
      FROM slice_rows)
WHERE CASE field
          WHEN 'naics' THEN raw_value SIMILAR TO ' *[0-9]{1,9} *'
          WHEN 'year_label' THEN raw_value SIMILAR TO '(?s)[0-9]{4} (Quarter [1-4]|Annual.*)'
          ELSE translate(raw_value, 'D$,', '0') SIMILAR TO ' *-?[0-9]{1,18} *'
      END IS NOT TRUE
GROUP BY ALL
