-- uses: best_effort_responses
SELECT run_id, keyword, attempt, snapshot_date, fetched_at, score
FROM best_effort_responses
JOIN interest_points USING (run_id, keyword, attempt)
WHERE attempt <= 1 AND country = 'TH' AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, keyword ORDER BY point_ts DESC) = 1
