-- uses: launch_days
WITH
videos AS (
    SELECT label_id, min(age_days) FILTER (view_count >= 100000) AS reached_at,
        coalesce(reached_at, max(age_days)) AS observed_until
    FROM launch_days
    WHERE genre = 'GL' AND label_id IS NOT NULL
    GROUP BY label_id, video_id
),
life_table AS (
    SELECT label_id, age_days, count(*) FILTER (observed_until >= age_days) AS at_risk,
        count(*) FILTER (reached_at = age_days) AS reached,
        count(*) FILTER (reached_at IS NULL AND observed_until = age_days) AS censored
    FROM (SELECT DISTINCT label_id, observed_until AS age_days FROM videos)
    JOIN videos USING (label_id)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - reached / at_risk) OVER (PARTITION BY label_id ORDER BY age_days) AS share_reached
FROM life_table
