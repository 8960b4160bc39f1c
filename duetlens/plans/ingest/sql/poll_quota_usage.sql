-- uses: request_batches, explode_videos
WITH sent AS (
    SELECT DISTINCT run_id, pairing_id, batch_no, fetched_at, timezone('UTC', fetched_at)::DATE AS quota_date
    FROM statistics_responses
), asked AS (
    SELECT DISTINCT run_id, quota_date, pairing_id FROM sent
), costs AS (
    SELECT run_id, quota_date, count(*) AS requests,
        (sum(count(*)) OVER (PARTITION BY quota_date))::BIGINT AS day_requests
    FROM sent
    GROUP BY run_id, quota_date
), planned AS (
    SELECT run_id, quota_date, count(batch_no) AS planned_requests
    FROM asked LEFT JOIN request_batches USING (pairing_id)
    GROUP BY ALL
), pooled AS (
    SELECT run_id, quota_date, count(video_id) AS listed_ids, count(DISTINCT video_id) AS distinct_ids,
        (count(DISTINCT video_id) + 49) // 50 AS pooled_requests
    FROM asked LEFT JOIN explode_videos USING (pairing_id)
    GROUP BY ALL
)
SELECT run_id, quota_date, requests, day_requests, day_requests / 10000 AS quota_share,
    day_requests > 10000 AS over_quota, planned_requests, listed_ids, distinct_ids, pooled_requests,
    planned_requests - pooled_requests AS saved_requests
FROM costs JOIN planned USING (run_id, quota_date) JOIN pooled USING (run_id, quota_date)
