-- uses: stacked_series
SELECT line_no, series_idx, county,
       z || ' $' || floor(y / 1e9 + 0.5)::HUGEINT || 'B' AS in_billions,
       z || ' $' || floor(y / 1e6 + 0.5)::HUGEINT || 'M' AS in_millions
FROM stacked_series
