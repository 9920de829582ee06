WITH RECURSIVE reach AS (
    SELECT area_id, area_id AS reached FROM area_pairs
    UNION
    SELECT reach.area_id, neighbour.area_id
    FROM reach
    JOIN area_pairs AS own ON own.area_id = reach.reached
    JOIN area_pairs AS neighbour USING (intersection_id)
)
SELECT
    reach.area_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS areas,
    count(DISTINCT intersection_id) AS intersections
FROM reach
JOIN area_pairs ON area_pairs.area_id = reach.reached
GROUP BY ALL
