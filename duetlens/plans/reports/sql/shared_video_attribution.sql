-- uses: view_snapshots
SELECT snapshot_date, pairing_id, sum(view_count)::BIGINT AS attributed_views,
    coalesce(sum(view_count) FILTER (sharers = 1), 0)::BIGINT AS exclusive_views,
    count(*) FILTER (sharers > 1) AS shared_videos, sum(view_count / sharers) AS split_views
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, video_id) AS sharers FROM view_snapshots)
GROUP BY ALL
