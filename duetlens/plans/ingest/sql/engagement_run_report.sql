-- uses: decoded_responses, attributed_items
SELECT run_id, min(snapshot_date) AS snapshot_date, count(*) AS responses,
    count(*) FILTER (fault = 'failed_request') AS failed_requests,
    count(*) FILTER (fault <> 'failed_request') AS bad_bodies,
    count(fault) = 0 AS accepted,
    (SELECT count(*) FROM attributed_items AS written WHERE written.run_id = decoded.run_id) AS rows_written,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at
FROM decoded_responses AS decoded
GROUP BY run_id
