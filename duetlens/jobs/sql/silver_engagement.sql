-- uses: latest_snapshot
SELECT * EXCLUDE (ingested_at), timezone('Asia/Bangkok', ingested_at) AS ingested_at_ict
FROM latest_snapshot
