SELECT
    corridor_id,
    src_file,
    src_row,
    date,
    from_spot,
    to_spot,
    vehicle_id,
    travel_seconds,
    if(travel_seconds < q1, 'low', 'high') AS side,
    if(travel_seconds < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM first_passages
JOIN section_quartiles USING (corridor_id, date, from_spot, to_spot)
WHERE travel_seconds NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
