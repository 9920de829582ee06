SELECT from_spot, to_spot, median(travel_seconds) AS usual_seconds, count(*) AS section_passages
FROM timed_passages
GROUP BY ALL
