SELECT * EXCLUDE (day_type) FROM movement_volumes
