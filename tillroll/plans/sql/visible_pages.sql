-- Pages of every kind without their comments, scripts and styles.
SELECT kind, page_id,
       regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>',
                      '', 'g') AS html
FROM (SELECT 'form' AS kind, page_id, html FROM form_pages
      UNION ALL SELECT 'report', page_id, html FROM report_pages
      UNION ALL SELECT 'sector', page_id, html FROM sector_pages)
