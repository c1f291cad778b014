WITH gaps AS (
    SELECT form_id, fetched_at,
           fetched_at - lag(fetched_at) OVER (PARTITION BY form_id ORDER BY fetched_at) AS gap
    FROM report_pages
)
SELECT form_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_pages
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND)
                    OVER (PARTITION BY form_id ORDER BY fetched_at) AS session_no
      FROM gaps)
GROUP BY form_id, session_no
