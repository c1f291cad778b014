SELECT county_name, period_start, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units,
       max(max(loaded_at)) OVER (PARTITION BY period_start) >= TIMESTAMP '2016-01-01' AS rewritten
FROM stored_facts
WHERE datetyp = 'A' AND county_name IS NOT NULL AND period_start IS NOT NULL
GROUP BY county_name, period_start
