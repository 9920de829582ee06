WITH channels AS (
    SELECT
        *,
        movement = 'LEFT'
            AND camera_id = max(camera_id) OVER (PARTITION BY intersection_id) AS is_last
    FROM imputed_volumes
)
SELECT
    intersection_id,
    slot_start,
    greatest(isodow(slot_start) - 5, 0)::INTEGER AS day_type,
    fsum(volume) AS total,
    fsum(volume) FILTER (NOT is_last) AS legacy_total,
    count(*) FILTER (source <> 'observed') AS filled_channels,
    round(total, 11) > 0 AS kept,
    round(legacy_total, 11) > 0 AS legacy_kept
FROM channels
GROUP BY intersection_id, slot_start
