SELECT *
FROM media_labels
WHERE label_id IS NOT NULL
QUALIFY label_position = max(label_position) OVER (PARTITION BY label_id)
