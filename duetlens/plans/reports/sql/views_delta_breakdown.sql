-- uses: view_snapshots
WITH
steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY pairing_id ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT pairing_id, snapshot_date FROM view_snapshots)
    QUALIFY previous_date IS NOT NULL
),
today AS (
    SELECT steps.*, video_id, view_count AS views FROM steps JOIN view_snapshots USING (pairing_id, snapshot_date)
),
earlier AS (
    SELECT steps.*, video_id, view_count AS former
    FROM steps
    JOIN view_snapshots AS seen ON seen.pairing_id = steps.pairing_id AND seen.snapshot_date = previous_date
)
SELECT snapshot_date, pairing_id, previous_date, (sum(views) - sum(former))::BIGINT AS total_delta,
    coalesce(sum(views - former), 0)::BIGINT AS organic_delta,
    count(*) FILTER (former IS NULL) AS videos_added,
    coalesce(sum(views) FILTER (former IS NULL), 0)::BIGINT AS added_views,
    count(*) FILTER (views IS NULL) AS videos_removed,
    coalesce(sum(former) FILTER (views IS NULL), 0)::BIGINT AS removed_views
FROM today
FULL JOIN earlier USING (pairing_id, snapshot_date, previous_date, video_id)
GROUP BY ALL
