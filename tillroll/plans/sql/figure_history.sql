-- uses: figure_rows
WITH loads AS (
    SELECT * FROM figure_rows
    QUALIFY row_number() OVER (PARTITION BY location_id, datetyp, period_start, naics, loaded_at
                               ORDER BY sales DESC, units DESC) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY [sales, units] IS DISTINCT FROM lag([sales, units])
            OVER (PARTITION BY location_id, datetyp, period_start, naics ORDER BY loaded_at)
)
SELECT location_id, datetyp, period_start, naics, (row_number() OVER figure)::INT AS version_no,
       sales, units, loaded_at AS valid_from, lead(loaded_at) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY location_id, datetyp, period_start, naics ORDER BY loaded_at)
