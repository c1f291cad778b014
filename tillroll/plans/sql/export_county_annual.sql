SELECT county_name, period_start AS date, coalesce(sum(naics), 0)::BIGINT AS naics,
       sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM stored_facts
WHERE datetyp = 'A' AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
