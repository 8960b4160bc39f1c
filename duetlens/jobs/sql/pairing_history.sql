-- uses: daily_gains
SELECT pairing_id, (row_number() OVER versions)::INTEGER AS version_no, label_id, genre, valid_from,
    lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current, days_observed
FROM (
    SELECT pairing_id, label_id, genre, min(snapshot_date) AS valid_from, count(*) AS days_observed
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY pairing_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY pairing_id, label_id, genre ORDER BY snapshot_date) AS island
        FROM daily_gains
    )
    GROUP BY pairing_id, label_id, genre, island
)
WINDOW versions AS (PARTITION BY pairing_id ORDER BY valid_from)
