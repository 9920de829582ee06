WITH listed AS (
    SELECT corridor_id, from_spot, to_spot, min(section_order) AS section_order
    FROM corridor_section
    GROUP BY ALL
)
SELECT
    corridor_id,
    date,
    from_spot,
    to_spot,
    section_order,
    count(src_row) AS vehicles,
    count(vehicle_id) AS passages,
    coalesce(sum(travel_seconds), 0)::BIGINT AS sum_seconds,
    avg(travel_seconds) AS mean_seconds,
    median(travel_seconds) AS median_seconds
FROM (SELECT DISTINCT corridor_id, date FROM corridor_passages)
JOIN listed USING (corridor_id)
LEFT JOIN first_passages USING (corridor_id, date, from_spot, to_spot)
GROUP BY ALL
