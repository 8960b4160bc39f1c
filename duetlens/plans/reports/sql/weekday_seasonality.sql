-- uses: daily_gains
SELECT label_id, isodow(snapshot_date)::INTEGER AS iso_weekday, count(*) AS observations,
    avg(view_gain) AS mean_view_gain, avg(view_gain) / nullif(any_value(label_mean), 0) AS seasonal_index
FROM (
    SELECT *, avg(view_gain) OVER (PARTITION BY label_id) AS label_mean
    FROM daily_gains
    WHERE label_id IS NOT NULL AND view_gain IS NOT NULL
)
GROUP BY ALL
