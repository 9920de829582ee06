WITH distinct_pages AS (
    SELECT DISTINCT source, coalesce(text, '') AS text FROM documents
), host_totals AS (
    SELECT source, count(*) AS total FROM distinct_pages GROUP BY source
), held_lines AS (
    SELECT DISTINCT source, text, trim(unnest(string_split(text, chr(10))), E' \t\r') AS line
    FROM distinct_pages
), frequent_lines AS (
    SELECT h.source, h.line
    FROM held_lines h JOIN host_totals t ON h.source IS NOT DISTINCT FROM t.source
    WHERE h.line <> ''
    GROUP BY h.source, h.line, t.total
    HAVING count(*) >= 5 AND count(*) / t.total > 0.01
), numbered_lines AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS lines FROM documents)
)
SELECT n.doc_id, n.source,
       string_agg(n.line, chr(10) ORDER BY n.place) FILTER (f.line IS NULL) AS text,
       CAST(count(f.line) AS INTEGER) AS lines_dropped
FROM numbered_lines n
LEFT JOIN frequent_lines f
    ON n.source IS NOT DISTINCT FROM f.source AND trim(n.line, E' \t\r') = f.line
GROUP BY n.doc_id, n.source
