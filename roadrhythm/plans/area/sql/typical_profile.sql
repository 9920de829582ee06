SELECT
    area_id,
    intersection_id,
    direction,
    day_type,
    hour,
    count(*) AS dates,
    avg(volume) AS mean_volume
FROM hourly_volumes
JOIN area_pairs USING (intersection_id)
GROUP BY ALL
