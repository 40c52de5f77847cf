-- The entries of exported documents, each with the keys above it.
WITH RECURSIVE nodes(document_id, sample_id, above, label, node) AS (
    SELECT document_id, node ->> 'Sample_ID', []::VARCHAR[], NULL::VARCHAR, node
    FROM (SELECT document_id, TRY_CAST(body AS JSON) AS node FROM sample_docs)
    WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT document_id, sample_id, list_append(above, child.key),
           if(len(above) > 0 AND regexp_full_match(child.key, '#[0-9]+'), child.key, NULL),
           child.value
    FROM nodes, json_each(node) AS child
    WHERE label IS NULL AND child.type = 'OBJECT'
)
SELECT document_id, sample_id, array_to_string(above[:-2], '.') AS gene, label, node
FROM nodes
WHERE label IS NOT NULL
