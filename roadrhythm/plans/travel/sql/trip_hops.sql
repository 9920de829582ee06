WITH hops AS (
    SELECT *
    FROM parsed_passages
    WHERE COLUMNS(['vehicle_id', 'from_spot', 'to_spot', 'arrived_at']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, from_spot, to_spot, arrived_at ORDER BY src_file, src_row
    ) = 1
),
marked AS (
    SELECT
        *,
        row_number() OVER vehicle AS position,
        lag(to_spot) OVER vehicle IS DISTINCT FROM from_spot
            OR arrived_at > lag(arrived_at) OVER vehicle + INTERVAL 1800 SECOND AS starts
    FROM hops
    WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY arrived_at, from_spot, to_spot)
)
SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id ORDER BY position) AS trip_no
FROM marked
