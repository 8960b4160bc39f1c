SELECT run_id, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at, count(*) AS failures,
    count(DISTINCT keyword) AS keyword_count
FROM (
    SELECT *, count(*) FILTER (opens_spell) OVER (PARTITION BY run_id ORDER BY fetched_at) AS spell_no
    FROM (
        SELECT *,
            epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at))
                > 300000000 AS opens_spell
        FROM (SELECT DISTINCT * FROM interest_attempts WHERE NOT ok)
    )
)
GROUP BY run_id, spell_no
