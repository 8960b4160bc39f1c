-- uses: silver_engagement, silver_engagement_over_ingested_bronze
SELECT merged.*,
    CASE WHEN was IS NULL THEN 'added' WHEN was IS NOT DISTINCT FROM merged THEN 'kept' ELSE 'replaced' END AS outcome
FROM silver_engagement_over_ingested_bronze AS merged
LEFT JOIN (SELECT stored AS was FROM silver_engagement AS stored)
    ON (was.snapshot_date, was.video_id, was.pairing_id)
        IS NOT DISTINCT FROM (merged.snapshot_date, merged.video_id, merged.pairing_id)
WHERE merged.snapshot_date = (SELECT min(snapshot_date) FROM statistics_responses)
