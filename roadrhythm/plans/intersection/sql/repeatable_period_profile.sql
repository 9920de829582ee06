SELECT
    intersection_id,
    day_type,
    period,
    camera_id,
    movement,
    count(*) AS slots,
    avg(volume) AS mean_volume,
    avg(total) AS mean_total,
    round_even(avg(volume) / avg(total) * 100, 0) / 100 AS rate
FROM repeatable_slot_periods
JOIN imputed_volumes USING (intersection_id, slot_start)
GROUP BY ALL
