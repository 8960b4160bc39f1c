-- uses: bronze_arrivals
SELECT table_name, snapshot_date, count(*) AS row_count, count(DISTINCT pairing_id) AS pairing_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(*) FILTER (delay > 0) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, timezone('UTC', ingested_at)::DATE - snapshot_date AS delay FROM bronze_arrivals)
GROUP BY ALL
