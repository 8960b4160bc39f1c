SELECT snapshot_date, attempt_limit, count(*) AS requests,
    count(*) FILTER (has_points) AS answered,
    count(*) FILTER (chosen IS NOT NULL AND NOT has_points) AS empty_answers,
    count(*) FILTER (chosen IS NULL) AS failed
FROM (
    SELECT *,
        EXISTS (
            FROM interest_points AS point
            WHERE point.run_id = request.run_id AND point.keyword = request.keyword AND point.attempt = chosen
                AND country = 'TH' AND score IS NOT NULL
        ) AS has_points
    FROM (
        SELECT snapshot_date, run_id, keyword, attempt_limit,
            min(attempt) FILTER (ok AND attempt <= attempt_limit) AS chosen
        FROM (SELECT *, unnest([1, 2, 3]) AS attempt_limit FROM interest_attempts)
        GROUP BY ALL
    ) AS request
)
GROUP BY ALL
