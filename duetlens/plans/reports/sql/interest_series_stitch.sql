-- uses: interest_series_scan
WITH RECURSIVE
points AS (
    SELECT *, dense_rank() OVER (PARTITION BY keyword ORDER BY fetched_at, run_id) AS series_no
    FROM interest_series_scan
),
steps AS (
    SELECT this.keyword, this.series_no,
        nullif(sum(earlier.score), 0) / nullif(sum(this.score) FILTER (earlier.score IS NOT NULL), 0) AS step
    FROM points AS this
    LEFT JOIN points AS earlier
        ON earlier.keyword = this.keyword AND earlier.series_no = this.series_no - 1
        AND earlier.point_ts = this.point_ts
    GROUP BY ALL
),
factors (keyword, series_no, chain_no, factor) AS (
    SELECT keyword, series_no, 1, 1::DOUBLE FROM steps WHERE series_no = 1
    UNION ALL
    SELECT steps.keyword, steps.series_no, chain_no + (step IS NULL)::INTEGER, coalesce(factor * step, 1)
    FROM factors
    JOIN steps ON steps.keyword = factors.keyword AND steps.series_no = factors.series_no + 1
)
SELECT keyword, chain_no, point_ts, count(*) AS series_count, avg(score * factor) AS stitched_score
FROM points
JOIN factors USING (keyword, series_no)
GROUP BY ALL
