-- Each document with the largest id among those that have the identical text.
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256,
       keep_id >= floor((min(doc_id) OVER () + max(doc_id) OVER ()) / 2) AS in_history
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
