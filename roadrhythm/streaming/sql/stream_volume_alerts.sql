WITH split AS (
    SELECT *, date > max(date) OVER () - 7 AS is_live FROM hourly_volumes
),
compared AS (
    SELECT *, avg(volume) FILTER (NOT is_live) OVER cell AS typical_volume
    FROM split
    WINDOW cell AS (PARTITION BY intersection_id, direction, day_type, hour)
)
SELECT
    intersection_id,
    direction,
    date + to_hours(hour) AS hour_start,
    volume,
    typical_volume,
    if(volume > typical_volume, 'high', 'low') AS kind
FROM compared
WHERE
    is_live
    AND typical_volume > 0
    AND volume NOT BETWEEN typical_volume / 2 AND typical_volume * 2
