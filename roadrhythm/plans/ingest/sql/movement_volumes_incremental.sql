-- One pass over the whole log, which the merged deliveries must equal.
SELECT
    camera_id,
    slot_start,
    sum(go_volume)::BIGINT AS go_volume,
    sum(left_volume)::BIGINT AS left_volume,
    count(*) AS log_rows,
    count(DISTINCT loaded_at::DATE) AS deliveries,
    max(loaded_at) AS last_loaded_at
FROM camera_counts
GROUP BY ALL
