SELECT
    corridor_id,
    date,
    from_spot,
    to_spot,
    count(*) AS n,
    avg(travel_seconds) AS mean,
    quantile_cont(travel_seconds, 0.25) AS q1,
    quantile_cont(travel_seconds, 0.5) AS median,
    quantile_cont(travel_seconds, 0.75) AS q3
FROM first_passages
WHERE travel_seconds IS NOT NULL
GROUP BY ALL
