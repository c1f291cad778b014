-- Annual sales per county, calendar year and sector.
SELECT county_name, year(period_start)::INT AS year, naics, sum(sales)::BIGINT AS sales
FROM stored_facts
WHERE datetyp = 'A' AND county_name IS NOT NULL AND naics IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
