WITH centred AS (
    SELECT *, median(sales::DOUBLE) OVER series AS median
    FROM (SELECT location_id, naics, date_trunc('quarter', period_start)::DATE AS quarter_start,
                 sum(sales)::BIGINT AS sales
          FROM stored_facts
          WHERE datetyp = 'Q' AND NOT is_suppressed AND naics IS NOT NULL
            AND period_start IS NOT NULL
          GROUP BY ALL)
    WINDOW series AS (PARTITION BY location_id, naics)
    QUALIFY count(*) OVER series >= 12
)
SELECT *, median(abs(sales - median)) OVER (PARTITION BY location_id, naics) AS mad
FROM centred
QUALIFY mad > 0 AND abs(sales - median) > 6 * mad
