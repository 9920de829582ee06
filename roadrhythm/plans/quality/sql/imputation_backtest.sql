WITH predicted AS (
    SELECT *, avg(observed) OVER nearby AS moving, avg(observed) OVER alike AS profile
    FROM (SELECT *, if(source = 'observed', volume, NULL) AS observed FROM imputed_volumes)
    WINDOW
        nearby AS (
            PARTITION BY intersection_id, camera_id, movement
            ORDER BY slot_start ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING EXCLUDE CURRENT ROW
        ),
        alike AS (
            PARTITION BY
                intersection_id, camera_id, movement,
                slot_start::TIME, greatest(isodow(slot_start), 5)
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )
)
SELECT
    intersection_id,
    camera_id,
    movement,
    count(*) AS tested,
    avg(observed) AS mean_volume,
    avg(abs(observed - moving)) AS moving_error,
    avg(abs(observed - profile)) AS profile_error
FROM predicted
WHERE observed IS NOT NULL AND moving IS NOT NULL AND profile IS NOT NULL
GROUP BY ALL
