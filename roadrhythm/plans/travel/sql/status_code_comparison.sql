SELECT
    from_spot,
    to_spot,
    status_code,
    count(*) AS passages,
    count(*) / sum(count(*)) OVER (PARTITION BY from_spot, to_spot) AS share,
    count(travel_seconds) AS timed,
    avg(travel_seconds) AS mean_seconds,
    median(travel_seconds) AS median_seconds
FROM probe_passage
WHERE from_spot IS NOT NULL AND to_spot IS NOT NULL
GROUP BY from_spot, to_spot, status_code
