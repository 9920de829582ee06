SELECT
    origin,
    destination,
    day_type,
    count(*) AS trips,
    count(DISTINCT vehicle_id) AS vehicles,
    avg(hops) AS mean_hops,
    count(trip_seconds) AS timed_trips,
    median(trip_seconds) AS median_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY origin, day_type) AS origin_share
FROM (SELECT *, greatest(isodow(first_arrival) - 5, 0)::INTEGER AS day_type FROM vehicle_trips)
GROUP BY origin, destination, day_type
