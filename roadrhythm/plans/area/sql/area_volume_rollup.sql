WITH levels AS (
    SELECT 'intersection' AS level, area_id, intersection_id AS shown, intersection_id
    FROM area_pairs
    UNION
    SELECT 'area', area_id, NULL, intersection_id FROM area_pairs
    UNION
    SELECT 'network', NULL, NULL, intersection_id FROM area_pairs
),
hours AS (
    SELECT *, sum(volume) OVER (PARTITION BY level, date, area_id, shown, hour) AS hour_volume
    FROM hourly_volumes
    JOIN levels USING (intersection_id)
)
SELECT
    level,
    date,
    area_id,
    shown AS intersection_id,
    sum(volume)::BIGINT AS volume,
    count(DISTINCT hours.intersection_id) AS intersections,
    first(hour ORDER BY hour_volume DESC, hour) AS busiest_hour,
    max(hour_volume)::BIGINT AS busiest_volume
FROM hours
GROUP BY level, date, area_id, shown
