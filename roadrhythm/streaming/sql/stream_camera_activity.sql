WITH marked AS (
    SELECT
        camera_id,
        ts,
        ts - lag(ts) OVER (PARTITION BY camera_id ORDER BY ts)
            >= INTERVAL 30 MINUTE AS follows_silence
    FROM camera_counts
),
numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY camera_id ORDER BY ts) AS stretch
    FROM marked
)
SELECT camera_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS log_rows
FROM numbered
GROUP BY camera_id, stretch
