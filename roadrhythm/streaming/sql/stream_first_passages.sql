SELECT * EXCLUDE (section, arrived_at, sightings) FROM first_passages
