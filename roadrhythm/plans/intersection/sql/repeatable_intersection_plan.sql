WITH ballots AS (
    SELECT
        intersection_id,
        day_type,
        hour(slot_start)::INTEGER AS hour,
        minute(slot_start)::INTEGER AS minute,
        period,
        count(*) AS votes,
        min(slot_start) AS first_seen
    FROM repeatable_slot_periods
    GROUP BY ALL
)
SELECT
    intersection_id,
    day_type,
    hour,
    minute,
    period,
    (sum(votes) OVER clock)::BIGINT AS dates,
    votes,
    votes / sum(votes) OVER clock AS agreement
FROM ballots
WINDOW clock AS (PARTITION BY intersection_id, day_type, hour, minute)
QUALIFY row_number() OVER (clock ORDER BY votes DESC, first_seen) = 1
