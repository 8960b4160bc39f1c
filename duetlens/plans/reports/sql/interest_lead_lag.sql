-- uses: interest_view_pairs
SELECT pairing_id, lag_days, count(*) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM interest_view_pairs
GROUP BY ALL
