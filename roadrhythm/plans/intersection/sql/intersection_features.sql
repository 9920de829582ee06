SELECT
    intersection_id,
    slot_start,
    camera_id,
    movement,
    day_type,
    total,
    volume / total AS share,
    coalesce(
        (total - min(total) OVER alike) / nullif(max(total) OVER alike - min(total) OVER alike, 0),
        0
    ) AS scaled_total
FROM imputed_volumes
JOIN slot_totals USING (intersection_id, slot_start)
WHERE kept
WINDOW alike AS (PARTITION BY intersection_id, day_type)
