SELECT calendar_date,
    isodow(calendar_date)::INTEGER AS iso_weekday,
    isoyear(calendar_date)::INTEGER AS iso_year,
    weekofyear(calendar_date)::INTEGER AS iso_week,
    date_trunc('week', calendar_date)::DATE AS week_start,
    date_trunc('month', calendar_date)::DATE AS month_start,
    isodow(calendar_date) >= 6 AS is_weekend,
    EXISTS (FROM bronze_engagement WHERE snapshot_date = calendar_date) AS has_engagement,
    EXISTS (FROM bronze_search_interest WHERE snapshot_date = calendar_date) AS has_interest
FROM (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT snapshot_date FROM bronze_engagement UNION SELECT snapshot_date FROM bronze_search_interest)
)
