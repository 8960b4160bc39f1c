-- uses: daily_gains, fact_search_interest
SELECT snapshot_date, pairing_id, gains.pairing_id IS NOT NULL AS is_observed,
    last_value(total_views IGNORE NULLS) OVER history AS total_views,
    last_value(total_likes IGNORE NULLS) OVER history AS total_likes,
    last_value(total_comments IGNORE NULLS) OVER history AS total_comments,
    gap_days, view_gain, comment_gain, interest_score
FROM (
    SELECT pairing_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM daily_gains
    GROUP BY pairing_id
)
LEFT JOIN daily_gains AS gains USING (pairing_id, snapshot_date)
LEFT JOIN fact_search_interest USING (pairing_id, snapshot_date)
WINDOW history AS (PARTITION BY pairing_id ORDER BY snapshot_date)
