-- uses: daily_gains
SELECT early.pairing_id, early.label_id, early.genre,
    (late.snapshot_date - early.snapshot_date)::INTEGER AS lag_days, early.comment_gain AS x, late.view_gain AS y
FROM daily_gains AS early
JOIN daily_gains AS late
    ON late.pairing_id = early.pairing_id AND abs(late.snapshot_date - early.snapshot_date) <= 7
WHERE early.comment_gain IS NOT NULL AND late.view_gain IS NOT NULL
