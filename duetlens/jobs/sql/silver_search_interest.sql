SELECT * EXCLUDE (ingested_at), timezone('Asia/Bangkok', ingested_at) AS ingested_at_ict
FROM bronze_search_interest
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, pairing_id, keyword, country
    ORDER BY ingested_at DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST,
        interest_score DESC NULLS LAST
) = 1
