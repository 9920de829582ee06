-- A stamp is real if printing the parsed time gives the same text back.
WITH parsed AS (
    SELECT
        *,
        try_strptime(arrived_raw, '%Y%m%d%H%M%S') AS arrival,
        try_strptime(departed_raw, '%Y%m%d%H%M%S') AS departure
    FROM probe_passage
)
SELECT
    * EXCLUDE (arrival, departure),
    CASE
        WHEN strftime(arrival, '%Y%m%d%H%M%S') = arrived_raw AND year(arrival) > 0 THEN arrival
    END AS arrived_at,
    CASE
        WHEN strftime(departure, '%Y%m%d%H%M%S') = departed_raw AND year(departure) > 0
            THEN departure
    END AS departed_at,
    arrived_at::DATE AS date,
    greatest(isodow(arrived_at) - 5, 0)::INTEGER AS day_type
FROM parsed
