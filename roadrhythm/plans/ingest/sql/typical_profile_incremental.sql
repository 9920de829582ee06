-- One pass over all readings, which the merged deliveries must equal.
SELECT
    intersection_id,
    direction,
    day_type,
    hour,
    coalesce(sum(volume), 0)::BIGINT AS volume_sum,
    count(DISTINCT ts::DATE) AS dates,
    volume_sum / dates AS mean_volume,
    max(loaded_at) AS last_loaded_at
FROM usable_readings
GROUP BY intersection_id, direction, day_type, hour
