-- uses: silver_search_interest
SELECT *
FROM silver_search_interest
WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND country IS NOT NULL
    AND interest_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, pairing_id, country
    ORDER BY ingested_at_ict DESC NULLS LAST, keyword DESC NULLS LAST
) = 1
