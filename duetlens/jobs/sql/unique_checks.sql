-- uses: fact_content_engagement, silver_search_interest
SELECT check_name, snapshot_date, key_value, count(*) AS occurrences
FROM (
    SELECT 'label_id', NULL::DATE, label_id FROM media_labels
    UNION ALL
    SELECT 'pairing_id', NULL, pairing_id FROM pairings
    UNION ALL
    SELECT 'trend_keyword', NULL, trend_keyword FROM pairings
    UNION ALL
    SELECT 'gold_day', snapshot_date, pairing_id FROM fact_content_engagement WHERE snapshot_date IS NOT NULL
    UNION ALL
    SELECT 'interest_day', snapshot_date, pairing_id
    FROM silver_search_interest
    WHERE snapshot_date IS NOT NULL AND country = 'TH'
) AS tested (check_name, snapshot_date, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
