WITH RECURSIVE
-- Begin at the earliest point, and keep adding the point farthest from the centres so far.
starts AS (
    SELECT intersection_id, day_type, [arg_min(point, slot_start)] AS centres
    FROM slot_points
    GROUP BY ALL
    UNION ALL
    SELECT
        intersection_id, day_type, list_append(centres, first(point ORDER BY gap DESC, slot_start))
    FROM (
        SELECT *, list_min([round(list_distance(point, c) ** 2, 9) FOR c IN centres]) AS gap
        FROM starts
        JOIN slot_points USING (intersection_id, day_type)
    )
    WHERE gap > 0 AND len(centres) < 4
    GROUP BY intersection_id, day_type, centres
),
-- Move each centre to the mean of its points until nothing moves.
steps AS (
    SELECT intersection_id, day_type, 1 AS step, arg_max(centres, len(centres)) AS centres
    FROM starts
    GROUP BY ALL
    UNION ALL
    (
        WITH coordinates AS (
            SELECT
                steps.*,
                list_grade_up(
                    [round(list_distance(point, c) ** 2, 9) FOR c IN centres]
                )[1] AS centre,
                slot_start,
                generate_subscripts(point, 1) AS axis,
                unnest(point) AS value
            FROM steps
            JOIN slot_points USING (intersection_id, day_type)
        ),
        means AS (
            SELECT * EXCLUDE (slot_start, value), avg(value ORDER BY slot_start) AS value
            FROM coordinates
            GROUP BY ALL
        ),
        vectors AS (
            SELECT * EXCLUDE (axis, value), list(value ORDER BY axis) AS mean
            FROM means
            GROUP BY ALL
        ),
        occupied AS (
            SELECT * EXCLUDE (centre, mean), map(list(centre), list(mean)) AS mean_of
            FROM vectors
            GROUP BY ALL
        )
        SELECT
            intersection_id,
            day_type,
            step + 1,
            [coalesce(mean_of[i], c) FOR c, i IN centres] AS moved
        FROM occupied
        WHERE moved <> centres AND step < 300
    )
),
labelled AS (
    SELECT
        slot_points.*,
        list_grade_up([round(list_distance(point, c) ** 2, 9) FOR c IN centres])[1] AS centre
    FROM slot_points
    JOIN (
        SELECT intersection_id, day_type, arg_max(centres, step) AS centres FROM steps GROUP BY ALL
    ) USING (intersection_id, day_type)
)
SELECT
    intersection_id,
    slot_start,
    day_type,
    total,
    dense_rank() OVER (PARTITION BY intersection_id, day_type ORDER BY opened)::INT - 1 AS period
FROM (
    SELECT *, min(slot_start) OVER (PARTITION BY intersection_id, day_type, centre) AS opened
    FROM labelled
)
