SELECT
    intersection_id,
    direction,
    ts::DATE AS date,
    hour,
    day_type,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS readings
FROM usable_readings
GROUP BY ALL
