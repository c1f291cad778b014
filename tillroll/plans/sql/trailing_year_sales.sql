WITH quarters AS (
    SELECT location_id, date_trunc('quarter', period_start)::DATE AS quarter_start,
           sum(sales)::BIGINT AS sales
    FROM stored_facts WHERE datetyp = 'Q' AND period_start IS NOT NULL
    GROUP BY ALL
)
SELECT q.location_id, q.quarter_start, q.sales, count(*)::INT AS n_quarters,
       CASE WHEN count(*) = 4 THEN sum(recent.sales)::BIGINT END AS trailing_sales
FROM quarters AS q
JOIN quarters AS recent ON recent.location_id = q.location_id
    AND date_diff('month', recent.quarter_start, q.quarter_start) BETWEEN 0 AND 9
GROUP BY ALL
