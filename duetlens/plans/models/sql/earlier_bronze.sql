SELECT *
FROM bronze_engagement
WHERE ingested_at <= (SELECT max(ingested_at) - INTERVAL 720 HOUR FROM bronze_engagement)
