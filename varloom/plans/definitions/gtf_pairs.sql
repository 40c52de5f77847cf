-- Each attribute key of a record, with its last value and how often it occurs.
WITH found AS (
    SELECT file_path, line_no,
           regexp_extract_all(attribute_text, '[A-Za-z0-9_]+ +("[^"]*"|[^ ;]+)') AS pairs
    FROM gtf_records
), listed AS (
    SELECT file_path, line_no, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM found
), cut AS (
    SELECT *, split_part(pair, ' ', 1) AS attribute_key,
           regexp_replace(pair, '^[^ ]+ +', '') AS text
    FROM listed
)
SELECT file_path, line_no, attribute_key,
       arg_max(if(text LIKE '"%"', text[2:-2], text), place) AS value,
       count(*) AS occurrences
FROM cut
GROUP BY ALL
