-- uses: daily_gains
SELECT * FROM daily_gains QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY pairing_id)
