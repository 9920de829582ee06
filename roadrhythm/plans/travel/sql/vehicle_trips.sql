SELECT
    vehicle_id,
    trip_no,
    arg_min(from_spot, position) AS origin,
    arg_max(to_spot, position) AS destination,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival,
    count(*) AS hops,
    if(min(coalesce(travel_seconds, 0)) > 0, sum(travel_seconds), NULL)::BIGINT AS trip_seconds
FROM trip_hops
GROUP BY ALL
