-- uses: latest_interest_point, keyword_owners
SELECT snapshot_date, pairing_id, label_id, genre, keyword, 'TH' AS country, score AS interest_score,
    fetched_at AS ingested_at
FROM latest_interest_point
JOIN keyword_owners USING (keyword)
