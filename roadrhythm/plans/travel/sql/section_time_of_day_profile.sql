SELECT
    from_spot,
    to_spot,
    day_type,
    hour(arrived_at)::INTEGER AS hour,
    count(*) AS n,
    avg(travel_seconds) AS mean_seconds,
    median(travel_seconds) AS median_seconds,
    quantile_cont(travel_seconds, 0.95) AS p95_seconds,
    median(travel_seconds) / any_value(usual_seconds) AS slowdown
FROM timed_passages
JOIN section_medians USING (from_spot, to_spot)
GROUP BY ALL
