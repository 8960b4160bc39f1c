-- uses: fact_content_engagement, fact_content_engagement_over_multi_writer_union
SELECT unnest(coalesce(became, was)),
    CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'replaced' END AS outcome
FROM (SELECT stored AS was FROM fact_content_engagement AS stored)
FULL JOIN (SELECT rebuilt AS became FROM fact_content_engagement_over_multi_writer_union AS rebuilt)
    ON (was.snapshot_date, was.pairing_id, was.label_id, was.genre)
        IS NOT DISTINCT FROM (became.snapshot_date, became.pairing_id, became.label_id, became.genre)
WHERE was IS DISTINCT FROM became
