-- uses: daily_gains
SELECT snapshot_date, pairing_id, label_id, genre, comment_gain,
    median(comment_gain) OVER earlier AS baseline, count(*) OVER earlier AS baseline_days
FROM daily_gains
WHERE gap_days = 1 AND comment_gain IS NOT NULL
WINDOW earlier AS (
    PARTITION BY pairing_id ORDER BY snapshot_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND comment_gain >= 10 AND comment_gain > 3 * baseline
