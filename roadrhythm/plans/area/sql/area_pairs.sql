SELECT DISTINCT area_id, intersection_id
FROM area_map
WHERE area_id IS NOT NULL AND intersection_id IS NOT NULL
