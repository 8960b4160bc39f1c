SELECT snapshot_date, count(*) AS rows_before,
    count(*) - count(DISTINCT bronze) AS exact_repeats,
    count(DISTINCT bronze) - count(DISTINCT (pairing_id, keyword, country)) AS superseded,
    count(DISTINCT (pairing_id, keyword, country)) AS rows_kept
FROM bronze_search_interest AS bronze
GROUP BY snapshot_date
