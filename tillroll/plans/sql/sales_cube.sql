SELECT county_name, naics, year, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units,
       count(DISTINCT location_id) AS n_locations
FROM (SELECT *, year(period_start)::INT AS year FROM stored_facts)
WHERE datetyp = 'A' AND county_name IS NOT NULL AND naics IS NOT NULL AND year IS NOT NULL
GROUP BY CUBE (county_name, naics, year)
HAVING count(*) > 0
