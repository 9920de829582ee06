WITH drives AS (
    SELECT DISTINCT vehicle_id, from_spot, to_spot, departed_at, arrived_at
    FROM parsed_passages
    WHERE COLUMNS(['vehicle_id', 'from_spot', 'to_spot']) IS NOT NULL AND departed_at < arrived_at
),
company AS (
    SELECT
        own.*,
        count(*) - 1 AS companions,
        count(*) FILTER (other.departed_at <= own.departed_at) AS under_way
    FROM drives AS own
    JOIN drives AS other
        ON own.vehicle_id = other.vehicle_id
        AND own.departed_at < other.arrived_at
        AND other.departed_at < own.arrived_at
    GROUP BY ALL
)
SELECT
    vehicle_id,
    count(*) AS passages,
    count(*) FILTER (companions > 0) AS overlapping,
    max(under_way) AS peak,
    first(departed_at ORDER BY under_way DESC, departed_at) AS peak_at
FROM company
GROUP BY ALL
HAVING peak > 1
