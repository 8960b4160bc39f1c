-- uses: ingest_engagement
SELECT * FROM ingest_engagement
