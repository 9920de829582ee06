WITH facts AS (
    SELECT 'camera' AS kind, camera_id AS item FROM camera_log
    UNION ALL
    SELECT 'intersection', intersection_id::VARCHAR FROM approach_volume
),
pairs AS (
    SELECT 'camera' AS kind, camera_id AS item FROM camera_pairs
    UNION ALL
    SELECT 'intersection', intersection_id::VARCHAR FROM area_pairs
)
SELECT if(kind = 'camera', 'unknown_camera', 'unmapped_intersection') AS issue, item, count(*) AS n
FROM facts
ANTI JOIN pairs USING (kind, item)
WHERE item IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'silent_' || kind, item, count(*) FROM pairs ANTI JOIN facts USING (kind, item) GROUP BY ALL
UNION ALL
SELECT 'shared_' || kind, item, count(*) FROM pairs GROUP BY ALL HAVING count(*) > 1
