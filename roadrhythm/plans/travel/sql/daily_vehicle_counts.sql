SELECT corridor_id, date, count(vehicle_id) AS passages, count(DISTINCT [vehicle_id]) AS vehicles
FROM corridor_passages
GROUP BY ALL
