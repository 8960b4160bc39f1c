SELECT snapshot_date, count(*) AS rows_before,
    count(*) - count(DISTINCT bronze) AS exact_repeats,
    count(DISTINCT bronze) - count(DISTINCT (video_id, pairing_id)) AS superseded,
    count(DISTINCT (video_id, pairing_id)) AS rows_kept
FROM bronze_engagement AS bronze
GROUP BY snapshot_date
