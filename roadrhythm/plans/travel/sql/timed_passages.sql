SELECT *
FROM parsed_passages
WHERE
    status_code = 1305
    AND from_spot IS NOT NULL
    AND to_spot IS NOT NULL
    AND travel_seconds > 0
    AND arrived_at IS NOT NULL
