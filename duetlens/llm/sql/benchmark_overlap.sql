WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, size, array_to_string(words[first : first + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0),
        unnest(range(1, len(words) - size + 2)) AS starts (first)
), passages AS (
    SELECT doc_id, size, unnest(starts) AS first,
        unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN starts]) AS passage
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM texts, (SELECT DISTINCT size FROM windows)
        WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT *, unnest(range(first, first + size)) AS word FROM passages JOIN windows USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
