WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY intersection_id) AS areas FROM area_pairs
)
SELECT
    area_id,
    list_sort(list(DISTINCT intersection_id)) AS members,
    count(DISTINCT intersection_id) FILTER (areas > 1) AS shared_members,
    count(DISTINCT intersection_id) FILTER (direction IS NOT NULL) AS reporting_members,
    count(DISTINCT (intersection_id, direction)) FILTER (direction IS NOT NULL) AS channels,
    count(DISTINCT camera_id) AS cameras
FROM members
LEFT JOIN (SELECT DISTINCT intersection_id, direction FROM usable_readings) USING (intersection_id)
LEFT JOIN camera_pairs USING (intersection_id)
GROUP BY area_id
