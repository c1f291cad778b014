-- Annual sales per calendar year, sector and location.
SELECT year(period_start)::INT AS year, naics, location_id, sum(sales)::BIGINT AS sales
FROM stored_facts
WHERE datetyp = 'A' AND naics IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
