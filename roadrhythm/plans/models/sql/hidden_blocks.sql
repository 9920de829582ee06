-- The test cases of the learned gap fill, and the moving average that it has to beat.
WITH channels AS (
    SELECT
        *,
        if(source = 'observed', volume, NULL) AS actual,
        dense_rank() OVER (PARTITION BY intersection_id ORDER BY camera_id) - 1 AS camera_number,
        floor(epoch(slot_start) / (4 * 3600))::BIGINT AS block
    FROM imputed_volumes
)
SELECT
    intersection_id,
    slot_start,
    camera_id,
    movement,
    actual,
    coalesce(avg(actual) FILTER ((camera_number + block) % 11 <> 0) OVER nearby, 0) AS moving_fill
FROM channels
WINDOW nearby AS (
    PARTITION BY intersection_id, camera_id, movement
    ORDER BY slot_start ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING
)
QUALIFY (camera_number + block) % 11 = 0 AND actual IS NOT NULL
