-- uses: interest_view_pairs
SELECT label_id, lag_days, count(*) AS pairs, count(DISTINCT (pairing_id, keyword)) AS series_count,
    CASE WHEN bool_or(varies) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM (
    SELECT *, ln(x) - avg(ln(x)) OVER series AS dx, ln(y) - avg(ln(y)) OVER series AS dy,
        x > min(x) OVER series AS varies
    FROM interest_view_pairs
    WHERE lag_days >= 0 AND x > 0 AND y > 0 AND genre = 'GL' AND label_id IS NOT NULL
    WINDOW series AS (PARTITION BY label_id, lag_days, pairing_id, keyword)
)
GROUP BY ALL
