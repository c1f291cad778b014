-- The stored rows whose figure is fully named.
SELECT *
FROM stored_facts
WHERE location_id IS NOT NULL AND datetyp IS NOT NULL AND period_start IS NOT NULL
  AND naics IS NOT NULL
