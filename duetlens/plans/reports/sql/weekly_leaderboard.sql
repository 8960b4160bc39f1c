-- uses: daily_gains
WITH
closing AS (
    SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start
    FROM daily_gains
    WHERE label_id IS NOT NULL AND total_views IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY pairing_id, week_start)
),
board AS (
    SELECT this.week_start, this.label_id, this.pairing_id, this.total_views - earlier.total_views AS views_gained,
        (rank() OVER (PARTITION BY this.week_start, this.label_id ORDER BY views_gained DESC))::INTEGER AS label_rank
    FROM closing AS this
    JOIN closing AS earlier ON earlier.pairing_id = this.pairing_id AND earlier.week_start = this.week_start - 7
)
SELECT this.*, earlier.label_rank AS previous_rank
FROM board AS this
LEFT JOIN board AS earlier
    ON earlier.pairing_id = this.pairing_id AND earlier.label_id = this.label_id
    AND earlier.week_start = this.week_start - 7
