-- The test week of the volume forecast, and the training mean that it is measured against.
WITH split AS (
    SELECT *, date > max(date) OVER () - 7 AS is_test FROM hourly_volumes
)
SELECT
    intersection_id,
    direction,
    date,
    hour,
    volume AS actual,
    coalesce(avg(volume) FILTER (NOT is_test) OVER cell, 0) AS baseline
FROM split
WINDOW cell AS (PARTITION BY intersection_id, direction, day_type, hour)
QUALIFY is_test
