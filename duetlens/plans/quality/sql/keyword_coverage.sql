-- uses: silver_search_interest
SELECT pairing_id, keyword, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS days_scored, count(*) FILTER (interest_score = 0) AS zero_days,
    days_scored / (last_date - first_date + 1) AS coverage, zero_days = days_scored AS always_zero
FROM silver_search_interest
WHERE country = 'TH' AND snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND keyword IS NOT NULL
    AND interest_score IS NOT NULL
GROUP BY pairing_id, keyword
