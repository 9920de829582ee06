SELECT
    corridor_id,
    date,
    from_spot,
    to_spot,
    vehicle_id,
    from_spot || '-' || to_spot AS section,
    src_file,
    src_row,
    arrived_at,
    travel_seconds,
    count(*) OVER vehicle AS sightings
FROM corridor_passages
SEMI JOIN corridor_section USING (corridor_id, from_spot, to_spot)
WINDOW vehicle AS (PARTITION BY corridor_id, date, from_spot, to_spot, vehicle_id)
QUALIFY row_number() OVER (vehicle ORDER BY src_file, src_row) = 1
