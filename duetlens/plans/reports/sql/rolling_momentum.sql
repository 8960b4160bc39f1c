-- uses: daily_gains
SELECT snapshot_date, pairing_id,
    avg(view_gain) OVER one_week AS view_gain_7d, avg(view_gain) OVER four_weeks AS view_gain_28d,
    CASE WHEN view_gain_28d > 0.000001 THEN view_gain_7d / view_gain_28d END AS view_momentum,
    avg(comment_gain) OVER one_week AS comment_gain_7d, avg(comment_gain) OVER four_weeks AS comment_gain_28d,
    CASE WHEN comment_gain_28d > 0.000001 THEN comment_gain_7d / comment_gain_28d END AS comment_momentum
FROM daily_gains
WINDOW
    one_week AS (PARTITION BY pairing_id ORDER BY snapshot_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY pairing_id ORDER BY snapshot_date RANGE INTERVAL 27 DAY PRECEDING)
