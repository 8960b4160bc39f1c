-- uses: current_labels, current_pairings
SELECT label_id, label_name, has_mascot_program, mascot_note,
    count(pairing_id) AS pairing_count, count(*) FILTER (genre = 'GL') AS gl_pairing_count
FROM current_labels
LEFT JOIN current_pairings USING (label_id)
GROUP BY ALL
