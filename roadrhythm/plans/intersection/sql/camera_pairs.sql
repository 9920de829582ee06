SELECT DISTINCT intersection_id, camera_id
FROM camera_master
WHERE intersection_id IS NOT NULL AND camera_id IS NOT NULL
