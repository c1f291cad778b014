-- uses: stacked_series
SELECT *,
       '$' || rtrim(rtrim((floor(y_max)::DECIMAL(28, 0) * 0.000000001)::VARCHAR, '0'), '.') || 'B'
           AS y_max_label
FROM (SELECT county, list(DISTINCT x ORDER BY x) AS dates, max(y1) AS y_max
      FROM stacked_series
      WHERE county IS NOT NULL AND x IS NOT NULL
      GROUP BY county)
