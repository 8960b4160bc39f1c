-- uses: fact_content_engagement, fact_content_engagement_over_earlier_bronze
SELECT *,
    NOT EXISTS (
        FROM fact_content_engagement AS today
        WHERE (today.snapshot_date, today.pairing_id, today.label_id, today.genre,
                today.total_views, today.total_likes, today.total_comments)
            IS NOT DISTINCT FROM (earlier.snapshot_date, earlier.pairing_id, earlier.label_id, earlier.genre,
                earlier.total_views, earlier.total_likes, earlier.total_comments)
    ) AS restated
FROM fact_content_engagement_over_earlier_bronze AS earlier
