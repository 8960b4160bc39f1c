SELECT *
FROM bronze_search_interest
ORDER BY ingested_at DESC NULLS LAST, snapshot_date DESC NULLS LAST, pairing_id DESC NULLS LAST,
    label_id DESC NULLS LAST, genre DESC NULLS LAST, keyword DESC NULLS LAST, country DESC NULLS LAST,
    interest_score DESC NULLS LAST
LIMIT 20
