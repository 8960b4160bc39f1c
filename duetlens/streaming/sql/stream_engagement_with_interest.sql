-- uses: daily_gains, fact_search_interest
SELECT snapshot_date, pairing_id, totals.pairing_id IS NOT NULL AS has_engagement,
    scores.pairing_id IS NOT NULL AS has_interest, total_views, total_likes, total_comments, keyword, interest_score
FROM daily_gains AS totals
FULL JOIN fact_search_interest AS scores USING (snapshot_date, pairing_id)
