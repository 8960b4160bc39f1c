SELECT DISTINCT run_id, keyword, attempt, snapshot_date, fetched_at
FROM interest_attempts
WHERE ok AND attempt <= 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, keyword)
