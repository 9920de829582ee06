SELECT
    area_id,
    day_type,
    hour,
    list(intersection_id || '-' || direction ORDER BY intersection_id, direction) AS channels,
    list(mean_volume ORDER BY intersection_id, direction) AS volumes,
    fsum(mean_volume) AS total
FROM area_features
SEMI JOIN typical_profile USING (area_id, day_type, hour)
GROUP BY ALL
