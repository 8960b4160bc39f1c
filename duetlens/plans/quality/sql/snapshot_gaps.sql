-- uses: bronze_arrivals
WITH
observed AS (
    SELECT DISTINCT table_name, pairing_id, snapshot_date, max(snapshot_date) OVER (PARTITION BY table_name) AS latest
    FROM bronze_arrivals
    WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL
),
missing AS (
    SELECT table_name, pairing_id, unnest(generate_series(min(snapshot_date), latest, INTERVAL 1 DAY))::DATE AS day,
        latest
    FROM observed
    GROUP BY table_name, pairing_id, latest
    EXCEPT
    SELECT * FROM observed
)
SELECT table_name, pairing_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days,
    bool_or(day = latest) AS is_open
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY table_name, pairing_id ORDER BY day))::INTEGER AS island
    FROM missing
)
GROUP BY table_name, pairing_id, island
