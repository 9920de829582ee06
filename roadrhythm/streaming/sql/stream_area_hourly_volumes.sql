SELECT
    area_id,
    date_trunc('hour', ts) AS hour_start,
    count(*) AS readings,
    coalesce(sum(volume), 0)::BIGINT AS volume
FROM (SELECT DISTINCT intersection_id, direction, ts, volume FROM usable_readings)
JOIN area_pairs USING (intersection_id)
GROUP BY ALL
