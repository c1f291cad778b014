WITH locations AS (
    SELECT DISTINCT location_seq, location_id,
           replace(replace(location_name, '<', ''), '/span>', '') AS location_name
    FROM slice_rows WHERE location_id <> 'Statewide'
), anchors AS (
    SELECT location_seq, max(replace(location_name, 'Unincorporated ', '')) AS county_name
    FROM locations WHERE contains(location_name, 'Unincorporated')
    GROUP BY ALL
)
SELECT locations.*, coalesce(contains(location_name, 'Unincorporated'), false) AS is_anchor,
       county_name
FROM locations ASOF LEFT JOIN anchors USING (location_seq)
