WITH cameras AS (
    SELECT
        intersection_id, ts::DATE AS date, hour(ts) AS hour, sum(go_volume + left_volume) AS camera
    FROM camera_counts
    JOIN camera_pairs USING (camera_id)
    GROUP BY ALL
),
detectors AS (
    SELECT intersection_id, date, hour, sum(volume) AS detector FROM hourly_volumes GROUP BY ALL
)
SELECT
    intersection_id,
    date,
    count(camera + detector) AS shared_hours,
    count(camera) - shared_hours AS camera_only_hours,
    count(detector) - shared_hours AS detector_only_hours,
    (sum(camera) FILTER (detector IS NOT NULL))::BIGINT AS camera_volume,
    (sum(detector) FILTER (camera IS NOT NULL))::BIGINT AS detector_volume,
    sum(abs(camera - detector))::BIGINT AS absolute_gap,
    camera_volume / nullif(detector_volume, 0) AS ratio
FROM cameras
FULL JOIN detectors USING (intersection_id, date, hour)
GROUP BY intersection_id, date
HAVING shared_hours > 0
