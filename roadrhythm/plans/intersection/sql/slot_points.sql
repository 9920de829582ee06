SELECT
    intersection_id,
    day_type,
    slot_start,
    total,
    list_append(list(share ORDER BY camera_id, movement), any_value(scaled_total)) AS point
FROM intersection_features
GROUP BY ALL
