WITH attempts AS (
    SELECT page_id, location_seq, fetched_at,
           html IS NULL OR contains(html, 'Runtime Error') AS failed
    FROM report_pages
)
SELECT a.page_id, a.location_seq, retry.page_id AS retry_page_id,
       CASE retry.failed WHEN true THEN 'failed_again' WHEN false THEN 'recovered'
            ELSE 'not_retried' END AS outcome
FROM attempts AS a
LEFT JOIN attempts AS retry ON retry.location_seq = a.location_seq
    AND retry.fetched_at > a.fetched_at AND retry.fetched_at <= a.fetched_at + INTERVAL 120 SECOND
WHERE a.failed
QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY retry.fetched_at, retry.page_id) = 1
