WITH pairs AS (
    SELECT corridor_id, from_spot, to_spot, count(*) AS passages, count(DISTINCT date) AS dates
    FROM corridor_passages
    ANTI JOIN corridor_section USING (corridor_id, from_spot, to_spot)
    WHERE from_spot IS NOT NULL AND to_spot IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (corridor_id, from_spot) IN (SELECT corridor_id, spot FROM corridor_spot)
        AND (corridor_id, to_spot) IN (SELECT corridor_id, spot FROM corridor_spot) AS both_listed,
    (corridor_id, to_spot, from_spot) IN (
        SELECT corridor_id, from_spot, to_spot FROM corridor_section
    ) AS reverse_listed
FROM pairs
