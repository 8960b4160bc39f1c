-- uses: comment_spikes, daily_gains
SELECT spike.label_id, (later.snapshot_date - spike.snapshot_date)::INTEGER AS days_after, count(*) AS spikes,
    median(later.view_gain / usual) AS median_lift
FROM (
    SELECT spike.pairing_id, spike.snapshot_date, spike.label_id, median(earlier.view_gain) AS usual
    FROM comment_spikes AS spike
    JOIN daily_gains AS earlier
        ON earlier.pairing_id = spike.pairing_id AND spike.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 7
    WHERE spike.genre = 'GL' AND spike.label_id IS NOT NULL
    GROUP BY ALL
) AS spike
JOIN daily_gains AS later
    ON later.pairing_id = spike.pairing_id AND later.snapshot_date - spike.snapshot_date BETWEEN 0 AND 7
WHERE usual > 0 AND later.view_gain IS NOT NULL
GROUP BY ALL
