WITH RECURSIVE members(keys, node) AS (
    SELECT []::VARCHAR[], node FROM document_entries
    UNION ALL
    SELECT list_append(keys, child.key), child.value
    FROM members, json_each(node) AS child
    WHERE json_type(node) = 'OBJECT'
), texts AS (
    SELECT array_to_string(keys, '/') AS field_path, nullif(nullif(node ->> '$', ''), '.') AS text
    FROM members
    WHERE json_type(node) = 'VARCHAR'
)
SELECT field_path, count(*) AS entry_count, count(text) AS filled_count,
       CASE filled_count
           WHEN 0 THEN 'empty'
           WHEN count(*) FILTER (text IN ('true', 'false')) THEN 'boolean'
           WHEN count(TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
           WHEN count(TRY_CAST(regexp_extract(text, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE))
               THEN 'double'
           ELSE 'string'
       END AS field_type
FROM texts
GROUP BY field_path
