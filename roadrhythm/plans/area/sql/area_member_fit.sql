WITH curves AS (
    SELECT area_id, intersection_id, day_type, hour, fsum(mean_volume) AS own
    FROM area_features
    GROUP BY ALL
),
compared AS (
    SELECT *, fsum(own) OVER peers AS rest, count(*) OVER peers AS peers
    FROM curves
    WINDOW peers AS (
        PARTITION BY area_id, day_type, hour
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    area_id,
    intersection_id,
    peers,
    fsum(own) / nullif(fsum(own + coalesce(rest, 0)), 0) AS volume_share,
    CASE
        WHEN max(own) - min(own) >= 1e-6 AND max(rest) - min(rest) >= 1e-6 THEN corr(own, rest)
    END AS correlation
FROM compared
GROUP BY ALL
