-- uses: ingest_search_interest
SELECT * FROM ingest_search_interest
