-- uses: fact_content_engagement, fact_search_interest
SELECT gold.snapshot_date, gold.pairing_id, gold.label_id, gold.genre, total_views, views_delta_1d,
    keyword, interest_score, scores.snapshot_date AS interest_date,
    (gold.snapshot_date - scores.snapshot_date)::INTEGER AS interest_age_days
FROM fact_content_engagement AS gold
ASOF LEFT JOIN fact_search_interest AS scores
    ON gold.pairing_id = scores.pairing_id AND gold.snapshot_date >= scores.snapshot_date
