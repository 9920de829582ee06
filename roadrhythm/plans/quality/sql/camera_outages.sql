WITH slots AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY intersection_id, camera_id ORDER BY slot_start) AS position,
        max(slot_start) OVER (PARTITION BY intersection_id) AS final_slot
    FROM imputed_volumes
    WHERE movement = 'GO'
),
silent AS (
    -- Along a run, the position among all slots and among the silent ones advance together.
    SELECT
        *,
        position
            - row_number() OVER (PARTITION BY intersection_id, camera_id ORDER BY position) AS run
    FROM slots
    WHERE source <> 'observed'
)
SELECT
    intersection_id,
    camera_id,
    min(slot_start) AS first_slot,
    max(slot_start) AS last_slot,
    count(*) AS slots,
    count(*) FILTER (source = 'zero') AS zero_filled,
    bool_or(slot_start = final_slot) AS ongoing
FROM silent
GROUP BY intersection_id, camera_id, run
