WITH opened AS (
    SELECT
        *,
        (from_spot = lag(to_spot) OVER listed AND to_spot <> lag(from_spot) OVER listed)
            IS NOT TRUE AS opens
    FROM corridor_section
    WINDOW listed AS (PARTITION BY corridor_id ORDER BY section_order)
),
routed AS (
    SELECT
        *,
        max(section_order) FILTER (opens)
            OVER (PARTITION BY corridor_id ORDER BY section_order) AS route_order
    FROM opened
),
routes AS (
    SELECT
        corridor_id,
        route_order,
        list([from_spot, to_spot] ORDER BY section_order) AS path,
        count(*) AS sections
    FROM routed
    GROUP BY ALL
),
runs AS (
    SELECT routes.*, max(hop.arrived_at) AS ended, sum(hop.travel_seconds)::BIGINT AS seconds
    FROM routes
    JOIN trip_hops AS opening ON [opening.from_spot, opening.to_spot] = path[1]
    JOIN trip_hops AS hop
        ON hop.vehicle_id = opening.vehicle_id
        AND hop.trip_no = opening.trip_no
        AND hop.position BETWEEN opening.position AND opening.position + sections - 1
    WHERE hop.status_code = 1305 AND hop.travel_seconds > 0
    GROUP BY corridor_id, route_order, path, sections, opening.vehicle_id, opening.position
    HAVING list([hop.from_spot, hop.to_spot] ORDER BY hop.position) = path
)
SELECT
    corridor_id,
    route_order,
    greatest(isodow(ended) - 5, 0)::INTEGER AS day_type,
    hour(ended)::INTEGER AS hour,
    path[1][1] AS origin,
    path[-1][2] AS destination,
    sections,
    count(*) AS runs,
    avg(seconds) AS mean_seconds,
    median(seconds) AS median_seconds
FROM runs
GROUP BY ALL
