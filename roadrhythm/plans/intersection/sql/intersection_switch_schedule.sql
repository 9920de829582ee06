WITH half_hours AS (
    -- Along a run, the clock and the count of the period's half-hours advance together.
    SELECT
        *,
        hour * 60 + minute AS start,
        start - 30 * row_number() OVER (
            PARTITION BY intersection_id, day_type, period ORDER BY hour, minute
        ) AS run
    FROM repeatable_intersection_plan
)
SELECT
    intersection_id,
    day_type,
    row_number() OVER (PARTITION BY intersection_id, day_type ORDER BY min(start))::INT AS run_no,
    min(start) AS start_minute,
    max(start) + 30 AS end_minute,
    period,
    sum(votes) / sum(dates) AS agreement
FROM half_hours
GROUP BY intersection_id, day_type, period, run
