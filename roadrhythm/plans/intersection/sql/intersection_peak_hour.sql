WITH quarters AS (
    SELECT
        intersection_id,
        time_bucket(INTERVAL 15 MINUTE, ts) AS start,
        sum(go_volume + left_volume) AS volume
    FROM camera_counts
    JOIN camera_pairs USING (camera_id)
    GROUP BY ALL
),
whole_days AS (
    SELECT intersection_id, date, start, coalesce(volume, 0) AS volume
    FROM (
        SELECT *, unnest(range(date::TIMESTAMP, date + INTERVAL 1 DAY, INTERVAL 15 MINUTE)) AS start
        FROM (SELECT DISTINCT intersection_id, start::DATE AS date FROM quarters)
    )
    LEFT JOIN quarters USING (intersection_id, start)
),
hours AS (
    SELECT
        intersection_id,
        date,
        (sum(volume) OVER whole_day)::BIGINT AS day_volume,
        start AS peak_start,
        (sum(volume) OVER ahead)::BIGINT AS peak_volume,
        max(volume) OVER ahead AS top
    FROM whole_days
    WINDOW
        whole_day AS (PARTITION BY intersection_id, date),
        ahead AS (
            PARTITION BY intersection_id, date
            ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        )
)
SELECT * EXCLUDE (top), CASE WHEN top > 0 THEN peak_volume / (4 * top) END AS peak_factor
FROM hours
WHERE peak_start::TIME <= TIME '23:00:00'
QUALIFY row_number() OVER (
    PARTITION BY intersection_id, date ORDER BY peak_volume DESC, peak_start
) = 1
