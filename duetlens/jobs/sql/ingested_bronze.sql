-- uses: ingest_engagement
SELECT * FROM bronze_engagement UNION ALL SELECT * FROM ingest_engagement
