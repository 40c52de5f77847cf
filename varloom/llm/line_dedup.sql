WITH lines AS (
    SELECT doc_id, number, line,
        list_filter(list_distinct(regexp_split_to_array(lower(line), '[ \t\r]')), lambda t: t <> '') AS tokens,
        row_number() OVER (ORDER BY doc_id, number) AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
tokens AS (SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines),
removed AS (
    SELECT DISTINCT later.place
    FROM tokens AS earlier
    JOIN tokens AS later ON earlier.token = later.token AND earlier.place < later.place
        AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY earlier.place, later.place, earlier.size, later.size
    HAVING 5 * count(*) >= 4 * (earlier.size + later.size - count(*))
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed.place IS NULL), '')
    END AS text,
    (count(*) FILTER (len(tokens) > 0 AND removed.place IS NULL))::INT AS lines_kept,
    count(removed.place)::INT AS lines_removed
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN removed ON removed.place = lines.place
GROUP BY doc_id
