SELECT
    section_quartiles.*,
    min(least(travel_seconds, q1))
        FILTER (travel_seconds >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(greatest(travel_seconds, q3))
        FILTER (travel_seconds <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM section_quartiles
JOIN first_passages USING (corridor_id, date, from_spot, to_spot)
GROUP BY ALL
