SELECT
    intersection_id,
    slot_start,
    day_type,
    list(camera_id || '_' || movement ORDER BY camera_id, movement) AS channels,
    list(volume ORDER BY camera_id, movement) AS volumes,
    total
FROM imputed_volumes
JOIN slot_totals USING (intersection_id, slot_start)
WHERE kept
GROUP BY ALL
