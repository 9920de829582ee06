WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTE, arrived_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM timed_passages
)
SELECT
    from_spot,
    to_spot,
    window_start,
    count(*) AS passages,
    avg(travel_seconds) AS mean_seconds,
    min(travel_seconds) AS min_seconds,
    max(travel_seconds) AS max_seconds
FROM windowed
GROUP BY ALL
