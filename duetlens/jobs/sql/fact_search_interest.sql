-- uses: country_scores
SELECT snapshot_date, pairing_id, label_id, genre, keyword, interest_score,
    CASE WHEN keyword = lag(keyword) OVER history THEN interest_score - lag(interest_score) OVER history END
        AS interest_delta
FROM country_scores
WHERE country = 'TH'
WINDOW history AS (PARTITION BY pairing_id ORDER BY snapshot_date)
