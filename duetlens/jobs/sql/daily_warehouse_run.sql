-- uses: fact_content_engagement_over_ingested_bronze
SELECT * FROM fact_content_engagement_over_ingested_bronze
