-- uses: interest_series_scan
SELECT run_id, keyword, attempt, fetched_at, count(*) AS point_count, max(point_ts) AS last_point_ts,
    (timezone('UTC', fetched_at)::DATE - last_point_ts::DATE)::INTEGER AS days_short
FROM interest_series_scan
GROUP BY run_id, keyword, attempt, fetched_at
