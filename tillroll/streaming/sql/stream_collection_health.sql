SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_pages,
       count(*) FILTER (html IS NULL OR contains(html, 'Runtime Error')) AS n_failed,
       count(*) FILTER (NOT contains(html, 'Runtime Error') AND contains(html,
           'That request does not appear to match any records in the database.')) AS n_empty
FROM report_pages
GROUP BY ALL
