SELECT *
FROM pairings
WHERE pairing_id IS NOT NULL
QUALIFY catalog_position = max(catalog_position) OVER (PARTITION BY pairing_id)
