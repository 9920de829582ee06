WITH channels AS (
    SELECT
        intersection_id,
        slot_start,
        camera_id,
        unnest(['GO', 'LEFT']) AS movement,
        unnest([go_volume, left_volume]) AS observed
    FROM (SELECT DISTINCT intersection_id, slot_start FROM movement_volumes)
    JOIN camera_pairs USING (intersection_id)
    LEFT JOIN movement_volumes USING (intersection_id, camera_id, slot_start)
)
SELECT
    intersection_id,
    slot_start,
    camera_id,
    movement,
    coalesce(observed, avg(observed) OVER nearby, 0)::DOUBLE AS volume,
    CASE
        WHEN observed IS NOT NULL THEN 'observed'
        WHEN avg(observed) OVER nearby IS NOT NULL THEN 'average'
        ELSE 'zero'
    END AS source
FROM channels
WINDOW nearby AS (
    PARTITION BY intersection_id, camera_id, movement
    ORDER BY slot_start ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING
)
