-- The test week of the travel-time model, and the training median that it is measured against.
WITH split AS (
    SELECT *, if(date > max(date) OVER () - 7, NULL, travel_seconds) AS trained FROM timed_passages
)
SELECT
    src_file,
    src_row,
    travel_seconds AS actual,
    coalesce(median(trained) OVER section, median(trained) OVER (), 0) AS baseline
FROM split
WINDOW section AS (PARTITION BY from_spot, to_spot)
QUALIFY trained IS NULL
