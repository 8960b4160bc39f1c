-- uses: fact_content_engagement
SELECT * FROM fact_content_engagement
