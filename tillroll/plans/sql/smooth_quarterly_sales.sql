-- uses: county_sector_quarters
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY county_name, naics ORDER BY quarter_start) AS step
    FROM county_sector_quarters
), smoothing AS (
    SELECT *, sales::DOUBLE AS smoothed FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, s.sales + (p.smoothed - s.sales)
                          * 0.75 ** (date_diff('month', p.quarter_start, s.quarter_start) / 3)
    FROM smoothing AS p
    JOIN steps AS s ON s.county_name = p.county_name AND s.naics = p.naics AND s.step = p.step + 1
)
SELECT county_name, naics, quarter_start, sales, smoothed FROM smoothing
