SELECT *, hour(ts)::INTEGER AS hour, greatest(isodow(ts) - 5, 0)::INTEGER AS day_type
FROM approach_volume
WHERE intersection_id IS NOT NULL AND direction IS NOT NULL AND ts IS NOT NULL
