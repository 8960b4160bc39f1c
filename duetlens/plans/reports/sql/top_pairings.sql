-- uses: latest_pairing_days
SELECT label_id,
    (row_number() OVER (PARTITION BY label_id ORDER BY total_views DESC, pairing_id))::INTEGER AS label_rank,
    pairing_id, genre, snapshot_date, total_views, total_likes, total_comments
FROM latest_pairing_days
WHERE label_id IS NOT NULL AND total_views IS NOT NULL
QUALIFY label_rank <= 4
