SELECT
    intersection_id,
    camera_id,
    slot_start,
    greatest(isodow(slot_start) - 5, 0)::INTEGER AS day_type,
    sum(go_volume)::BIGINT AS go_volume,
    sum(left_volume)::BIGINT AS left_volume,
    count(*) AS log_rows
FROM camera_counts
JOIN camera_pairs USING (camera_id)
GROUP BY ALL
