WITH checked AS (
    SELECT
        *,
        CASE
            WHEN arrived_at IS NULL THEN 'bad_arrival'
            WHEN coalesce(vehicle_id, '') = '' THEN 'no_vehicle'
            WHEN coalesce(from_spot, '') = '' OR coalesce(to_spot, '') = '' THEN 'no_section'
            WHEN departed_at IS NULL THEN 'bad_departure'
            WHEN coalesce(travel_seconds, 0) <= 0 THEN 'bad_duration'
            WHEN travel_seconds <> date_diff('second', departed_at, arrived_at) THEN 'mismatch'
        END AS fault
    FROM parsed_passages
),
verdicts AS (
    SELECT *, coalesce(fault, if(row_number() OVER copies > 1, 'repeat', 'ok')) AS verdict
    FROM checked
    WINDOW copies AS (
        PARTITION BY fault, vehicle_id, from_spot, to_spot, arrived_at ORDER BY src_file, src_row
    )
)
SELECT src_file, verdict, count(*) AS passages, min(src_row) AS first_row
FROM verdicts
GROUP BY ALL
