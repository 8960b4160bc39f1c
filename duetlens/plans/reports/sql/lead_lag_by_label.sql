-- uses: comment_view_pairs
SELECT label_id, lag_days, count(*) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM comment_view_pairs
WHERE genre = 'GL' AND label_id IS NOT NULL
GROUP BY ALL
