WITH last_word AS (
    SELECT *, first_value(release_date IGNORE NULLS) OVER in_order AS first_date
    FROM release_announcements
    WINDOW in_order AS (PARTITION BY release_id ORDER BY announced_at, announcement_id)
    QUALIFY lead(announcement_id) OVER in_order IS NULL
)
SELECT release_id, label_id, pairing_id, genre, release_date, (release_date - first_date)::INTEGER AS days_moved,
    (
        SELECT count(*)
        FROM last_word AS rival
        WHERE rival.release_date = own.release_date AND rival.genre = own.genre AND rival.label_id <> own.label_id
    ) AS rival_releases
FROM last_word AS own
WHERE release_date IS NOT NULL
