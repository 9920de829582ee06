WITH log AS (
    SELECT camera_id, ts, loaded_at, list_value(*COLUMNS('^(go|right|left)_')) AS counters
    FROM camera_log
)
SELECT
    camera_id,
    ts::DATE AS date,
    count(*) AS log_rows,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS intervals,
    intervals / 288 AS completeness,
    count(*) - count(DISTINCT (ts, counters)) AS repeated_rows,
    count(*) FILTER (list_count(counters) < 18) AS null_rows,
    count(*) FILTER (list_min(counters) < 0) AS negative_rows,
    count(*) FILTER (len([n FOR n IN counters IF n <> 0]) = 0) AS zero_rows,
    count(*) FILTER (loaded_at > ts + INTERVAL 2 HOUR) AS late_rows
FROM log
GROUP BY camera_id, date
