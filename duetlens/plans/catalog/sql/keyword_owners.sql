-- uses: keyword_fallback
SELECT owner.keyword, owner.pairing_id, owner.label_id, owner.genre, owner.is_fallback,
    count(*) AS entries, min(other.catalog_position) AS first_position,
    coalesce(
        list_sort(list(DISTINCT other.pairing_id)
            FILTER (other.pairing_id IS NOT NULL AND other.pairing_id IS DISTINCT FROM owner.pairing_id)),
        []
    ) AS displaced
FROM (FROM keyword_fallback QUALIFY catalog_position = max(catalog_position) OVER (PARTITION BY keyword)) AS owner
JOIN keyword_fallback AS other ON other.keyword = owner.keyword
GROUP BY ALL
