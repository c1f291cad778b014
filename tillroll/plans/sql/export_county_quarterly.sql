SELECT county_name, period_start AS date, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM stored_facts
WHERE datetyp = 'Q' AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
