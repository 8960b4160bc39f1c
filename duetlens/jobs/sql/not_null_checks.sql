-- uses: silver_engagement, fact_content_engagement
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'bronze_engagement', 'snapshot_date', count(*), count(*) - count(snapshot_date) FROM bronze_engagement
    UNION ALL
    SELECT 'bronze_engagement', 'video_id', count(*), count(*) - count(video_id) FROM bronze_engagement
    UNION ALL
    SELECT 'bronze_search_interest', 'snapshot_date', count(*), count(*) - count(snapshot_date)
    FROM bronze_search_interest
    UNION ALL
    SELECT 'silver_engagement', 'video_id', count(*), count(*) - count(video_id) FROM silver_engagement
    UNION ALL
    SELECT 'fact_content_engagement', 'pairing_id', count(*), count(*) - count(pairing_id)
    FROM fact_content_engagement
) AS checks (table_name, column_name, row_count, failures)
