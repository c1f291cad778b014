-- uses: upsert_facts
SELECT * EXCLUDE (action) FROM upsert_facts
