-- uses: build_facts
SELECT if(grouping(naics) = 0, 'sector', 'all') AS detail, datetyp, county_name, date, naics,
       short_names, sum(sales)::BIGINT AS sales, sum(units)::BIGINT AS units
FROM build_facts
WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL AND date IS NOT NULL
GROUP BY datetyp, county_name, date, GROUPING SETS ((naics, short_names), ())
HAVING grouping(naics) = 1 OR short_names IS NOT NULL
