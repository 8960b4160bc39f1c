-- uses: daily_totals
SELECT *,
    total_views - lag(total_views) OVER history AS views_delta_1d,
    total_comments - lag(total_comments) OVER history AS comments_delta_1d
FROM daily_totals
WINDOW history AS (
    PARTITION BY pairing_id ORDER BY snapshot_date NULLS FIRST, label_id NULLS FIRST, genre NULLS FIRST
)
