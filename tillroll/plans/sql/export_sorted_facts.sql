SELECT row_number() OVER (ORDER BY county_name NULLS LAST, location_id, datetyp,
                                   period_start NULLS LAST, naics NULLS LAST, sales, units)
           AS line_no,
       county_name, location_id, datetyp, period_start, naics, sales, units
FROM stored_facts
WHERE datetyp IN ('A', 'Q')
