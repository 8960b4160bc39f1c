-- uses: readable_documents
SELECT document_id, (place - 1)::INTEGER AS label_position,
    entry ->> 'label_id' AS label_id, entry ->> 'label_name' AS label_name,
    (entry ->> 'has_mascot_program')::BOOLEAN AS has_mascot_program, entry ->> 'mascot_note' AS mascot_note
FROM readable_documents, unnest(json_extract(content, '$.labels[*]')) WITH ORDINALITY AS listed (entry, place)
