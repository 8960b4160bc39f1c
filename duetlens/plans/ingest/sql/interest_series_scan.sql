-- uses: best_effort_responses
SELECT DISTINCT run_id, keyword, attempt, fetched_at, point_ts, score
FROM (SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_date FROM best_effort_responses)
JOIN interest_points USING (run_id, keyword, attempt)
WHERE country = 'TH' AND score IS NOT NULL AND point_ts::DATE BETWEEN fetch_date - INTERVAL 1 MONTH AND fetch_date
