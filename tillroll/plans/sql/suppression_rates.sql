SELECT county_name, naics, datetyp, count(*) AS n_rows,
       count(*) FILTER (is_suppressed) AS n_suppressed,
       avg(is_suppressed::INT) AS suppressed_share,
       count(DISTINCT location_id) FILTER (is_suppressed) AS n_locations_affected
FROM stored_facts
WHERE datetyp IN ('A', 'Q') AND county_name IS NOT NULL AND naics IS NOT NULL
GROUP BY ALL
