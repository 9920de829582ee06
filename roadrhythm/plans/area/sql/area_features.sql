WITH grid AS (
    SELECT
        area_id,
        (slot // 24)::INTEGER AS day_type,
        (slot % 24)::INTEGER AS hour,
        intersection_id,
        direction
    FROM (
        SELECT *, unnest(range(72)) AS slot
        FROM (SELECT DISTINCT area_id, intersection_id, direction FROM typical_profile)
    )
),
cells AS (
    SELECT grid.*, coalesce(mean_volume, 0) AS mean_volume
    FROM grid
    LEFT JOIN typical_profile USING (area_id, day_type, hour, intersection_id, direction)
),
totals AS (
    SELECT
        *,
        fsum(mean_volume) OVER (PARTITION BY area_id, day_type, hour) AS slot_total,
        fsum(mean_volume) OVER (PARTITION BY area_id) AS area_total
    FROM cells
)
SELECT
    * EXCLUDE (slot_total, area_total),
    if(abs(slot_total) < 1e-9, 0, mean_volume / slot_total) AS share,
    if(abs(area_total) < 1e-9, 0, slot_total / area_total) AS volume_share
FROM totals
