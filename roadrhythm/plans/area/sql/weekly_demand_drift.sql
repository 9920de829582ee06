WITH cells AS (
    SELECT
        intersection_id,
        date_trunc('week', later.date)::DATE AS week_start,
        later.volume AS own,
        earlier.volume AS partner
    FROM hourly_volumes AS later
    JOIN hourly_volumes AS earlier USING (intersection_id, direction, hour)
    WHERE earlier.date = later.date - 7
),
weeks AS (
    SELECT
        intersection_id,
        week_start,
        count(*) AS cells,
        sum(own)::BIGINT AS volume,
        sum(partner)::BIGINT AS previous_volume
    FROM cells
    GROUP BY ALL
)
SELECT
    weeks.*,
    CASE WHEN previous_volume > 0 THEN volume / previous_volume END AS growth,
    sum(abs(own / volume - partner / previous_volume) / 2)
        FILTER (volume > 0 AND previous_volume > 0) AS shift
FROM weeks
JOIN cells USING (intersection_id, week_start)
GROUP BY ALL
