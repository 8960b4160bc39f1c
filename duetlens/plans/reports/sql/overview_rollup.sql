-- uses: latest_pairing_days
SELECT CASE grouping(label_id, genre) WHEN 0 THEN 'genre' WHEN 1 THEN 'label' ELSE 'all' END AS rollup_level,
    label_id, genre, count(*) AS pairing_count, sum(total_views)::BIGINT AS total_views,
    sum(total_likes)::BIGINT AS total_likes, sum(total_comments)::BIGINT AS total_comments
FROM latest_pairing_days
GROUP BY ROLLUP (label_id, genre)
