-- uses: requested_periods
SELECT location_id, token, datetyp, period_start,
       coalesce(period_start BETWEEN min(present) OVER series AND max(present) OVER series, false)
           AS is_interior
FROM (SELECT DISTINCT location_id FROM stored_facts) CROSS JOIN requested_periods
LEFT JOIN (SELECT DISTINCT location_id, datetyp, period_start, period_start AS present
           FROM stored_facts) USING (location_id, datetyp, period_start)
WINDOW series AS (PARTITION BY location_id, datetyp)
QUALIFY present IS NULL
