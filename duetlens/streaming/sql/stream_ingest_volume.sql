SELECT timezone('UTC', date_trunc('hour', utc)) AS window_start,
    timezone('UTC', date_trunc('hour', utc) + INTERVAL 1 HOUR) AS window_end,
    label_id, count(*) AS row_count, count(*) FILTER (snapshot_date < utc::DATE) AS late_rows,
    count(*) FILTER (snapshot_date IS NULL OR video_id IS NULL) AS null_key_rows
FROM (SELECT *, timezone('UTC', ingested_at) AS utc FROM bronze_engagement WHERE ingested_at IS NOT NULL)
GROUP BY ALL
