WITH delays AS (
    SELECT
        date,
        from_spot,
        to_spot,
        count(*) AS passages,
        usual_seconds,
        sum(greatest(travel_seconds - usual_seconds, 0)) AS delay_seconds
    FROM timed_passages
    JOIN section_medians USING (from_spot, to_spot)
    GROUP BY ALL
)
SELECT date, (row_number() OVER ranking)::INTEGER AS rank, * EXCLUDE (date)
FROM delays
WINDOW ranking AS (PARTITION BY date ORDER BY delay_seconds DESC, from_spot, to_spot)
QUALIFY rank <= 10
