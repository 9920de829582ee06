WITH sided AS (
    SELECT
        corridor_id,
        from_spot,
        to_spot,
        travel_seconds,
        date < (SELECT max(date) - 6 FROM first_passages) AS is_before,
        count(*) OVER (PARTITION BY corridor_id, from_spot, to_spot, travel_seconds) AS tied
    FROM first_passages
    WHERE travel_seconds IS NOT NULL
),
wins AS (
    SELECT
        corridor_id,
        from_spot,
        to_spot,
        sum((1 + sign(earlier.travel_seconds - later.travel_seconds)) / 2) AS u
    FROM sided AS earlier
    JOIN sided AS later USING (corridor_id, from_spot, to_spot)
    WHERE earlier.is_before AND NOT later.is_before
    GROUP BY ALL
),
sides AS (
    SELECT
        corridor_id,
        from_spot,
        to_spot,
        count(*) FILTER (is_before) AS n_before,
        count(*) FILTER (NOT is_before) AS n_after,
        median(travel_seconds) FILTER (is_before) AS median_before,
        median(travel_seconds) FILTER (NOT is_before) AS median_after,
        count(*) AS n,
        sum(tied * tied - 1) AS ties
    FROM sided
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n, ties, u),
    u / (n_before * n_after) AS faster_share,
    CASE WHEN ties < n * n * n - n THEN
        (u - n_before * n_after / 2)
        / sqrt(n_before * n_after / 12 * (n + 1 - ties / (n * (n - 1))))
    END AS z
FROM sides
LEFT JOIN wins USING (corridor_id, from_spot, to_spot)
