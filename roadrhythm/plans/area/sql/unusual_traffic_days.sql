WITH cells AS (
    SELECT
        *,
        median(volume) OVER (PARTITION BY intersection_id, direction, day_type, hour) AS typical
    FROM hourly_volumes
),
days AS (
    SELECT
        intersection_id,
        date,
        day_type,
        count(*) AS cells,
        sum(volume)::BIGINT AS volume,
        sum(typical) AS typical_volume,
        CASE WHEN sum(typical) > 0 THEN sum(abs(volume - typical)) / sum(typical) END AS deviation
    FROM cells
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INTEGER AS rank
FROM days
WINDOW ranking AS (PARTITION BY intersection_id ORDER BY deviation DESC NULLS LAST, date)
