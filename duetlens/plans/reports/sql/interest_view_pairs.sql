-- uses: daily_gains, fact_search_interest
SELECT early.pairing_id, early.label_id, early.genre, early.keyword,
    (late.snapshot_date - early.snapshot_date)::INTEGER AS lag_days, early.interest_score AS x, late.view_gain AS y
FROM fact_search_interest AS early
JOIN daily_gains AS late
    ON late.pairing_id = early.pairing_id AND abs(late.snapshot_date - early.snapshot_date) <= 7
WHERE late.view_gain IS NOT NULL
