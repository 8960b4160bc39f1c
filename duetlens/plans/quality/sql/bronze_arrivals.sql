SELECT 'bronze_engagement' AS table_name, snapshot_date, pairing_id, ingested_at FROM bronze_engagement
UNION ALL
SELECT 'bronze_search_interest', snapshot_date, pairing_id, ingested_at FROM bronze_search_interest
