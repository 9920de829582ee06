WITH counters AS (
    SELECT * EXCLUDE (go_volume, left_volume)
    FROM camera_counts
    JOIN camera_pairs USING (camera_id)
),
sums AS (
    SELECT
        intersection_id,
        camera_id,
        greatest(isodow(ts) - 5, 0)::INTEGER AS day_type,
        upper(split_part(counter, '_', 1)) AS movement,
        upper(split_part(counter, '_', 2)) AS vehicle_class,
        coalesce(sum(n), 0)::BIGINT AS vehicles,
        count(n) AS readings
    FROM counters UNPIVOT INCLUDE NULLS (n FOR counter IN (COLUMNS('^(go|right|left)_')))
    GROUP BY ALL
)
SELECT *, coalesce(vehicles / nullif(sum(vehicles) OVER camera, 0), 0) AS share
FROM sums
WINDOW camera AS (PARTITION BY intersection_id, camera_id, day_type)
