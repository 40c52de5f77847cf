SELECT replace(gene, '.', '') AS gene_key,
       string_agg(DISTINCT gene, ',' ORDER BY gene) AS names,
       count(DISTINCT gene) AS name_count,
       count(DISTINCT geneid) AS geneid_count,
       count(DISTINCT sample_id) AS sample_count
FROM annotations
WHERE gene IS NOT NULL
GROUP BY 1
HAVING name_count > 1 OR geneid_count > 1
