SELECT * EXCLUDE (content), json_extract(content, '$.items[*]') AS items,
    CASE
        WHEN status IS NULL OR status >= 400 THEN 'failed_request'
        WHEN json_type(content) IS DISTINCT FROM 'OBJECT'
            OR json_type(content, '$.items') NOT IN ('ARRAY', 'NULL')
            OR list_bool_or([
                kind NOT IN ('OBJECT', 'NULL')
                FOR kind IN json_type(content, '$.items[*]') || json_type(content, '$.items[*].statistics')
            ]) THEN 'unreadable_body'
        WHEN list_bool_or([(item ->> 'id') IS NULL FOR item IN items]) THEN 'item_without_id'
        WHEN list_bool_or([
            counter IS NOT NULL
                AND (NOT regexp_full_match(counter, '[+-]?[0-9]+') OR TRY_CAST(counter AS BIGINT) IS NULL)
            FOR counter IN json_extract_string(content, '$.items[*].statistics.viewCount')
                || json_extract_string(content, '$.items[*].statistics.likeCount')
                || json_extract_string(content, '$.items[*].statistics.commentCount')
        ]) THEN 'bad_counter'
    END AS fault
FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS content FROM statistics_responses)
