-- uses: build_sectors
SELECT county_name, short_names, naics, period_start AS date,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM stored_facts JOIN build_sectors ON codes = naics
WHERE datetyp = 'A' AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
