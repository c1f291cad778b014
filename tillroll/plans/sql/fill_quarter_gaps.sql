WITH reported AS (
    SELECT location_id, naics, date_trunc('quarter', period_start)::DATE AS quarter_start,
           last(sales ORDER BY loaded_at, sales) AS sales
    FROM stored_facts
    WHERE datetyp = 'Q' AND NOT is_suppressed AND naics IS NOT NULL AND period_start IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT location_id, naics,
           unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE
               AS quarter_start
    FROM reported GROUP BY location_id, naics
)
SELECT calendar.*, reported.quarter_start AS source_quarter, sales
FROM calendar ASOF JOIN reported USING (location_id, naics, quarter_start)
