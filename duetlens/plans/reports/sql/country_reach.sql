-- uses: country_scores
SELECT pairing_id, country, count(*) AS days_observed,
    count(*) FILTER (interest_score > 0) AS days_with_interest,
    avg(interest_score) AS mean_interest, max(snapshot_date) AS last_date
FROM country_scores
GROUP BY ALL
