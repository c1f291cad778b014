-- uses: compile_slice_files
SELECT *,
       last_value(CASE WHEN contains(location_name, 'Unincorporated')
                       THEN replace(location_name, 'Unincorporated ', '') END IGNORE NULLS)
           OVER (ORDER BY slice_no, record_no) AS county_name
FROM (SELECT slice_no, record_no, location_id,
             replace(replace(location_name, '<', ''), '/span>', '') AS location_name
      FROM compile_slice_files
      WHERE location_id IS DISTINCT FROM 'Statewide')
