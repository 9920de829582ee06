SELECT
    intersection_id,
    list_sort(list(DISTINCT camera_id)) AS cameras,
    count(DISTINCT slot_start) AS slots,
    min(slot_start) AS first_slot,
    max(slot_start) AS last_slot,
    avg((source = 'observed')::INTEGER) AS observed_share
FROM camera_pairs
LEFT JOIN imputed_volumes USING (intersection_id, camera_id)
GROUP BY ALL
