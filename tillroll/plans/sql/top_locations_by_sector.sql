-- uses: location_sector_years
SELECT year, naics,
       (row_number() OVER (PARTITION BY year, naics ORDER BY sales DESC, location_id))::INT
           AS place,
       location_id, sales
FROM location_sector_years
QUALIFY place <= 10
