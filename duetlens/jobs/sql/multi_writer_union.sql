-- uses: load_engagement_records
SELECT * FROM bronze_engagement
UNION ALL
SELECT * EXCLUDE (load_id, line_no, writer) FROM load_engagement_records
