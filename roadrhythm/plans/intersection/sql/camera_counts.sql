-- Log rows that have a camera and a time, with their half-hour and their two flows.
SELECT
    *,
    time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start,
    list_sum([
        0, go_bike, go_car, go_suv, go_van, go_truck, go_bus,
        right_bike, right_car, right_suv, right_van, right_truck, right_bus
    ]) AS go_volume,
    list_sum([0, left_bike, left_car, left_suv, left_van, left_truck, left_bus]) AS left_volume
FROM camera_log
WHERE camera_id IS NOT NULL AND ts IS NOT NULL
