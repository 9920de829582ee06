SELECT DISTINCT corridor_id, parsed_passages.*
FROM parsed_passages
JOIN corridor_spot ON spot = from_spot OR spot = to_spot
WHERE status_code = 1305 AND arrived_at::TIME BETWEEN TIME '09:30:00' AND TIME '10:30:00'
