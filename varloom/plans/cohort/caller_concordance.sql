SELECT s AS seurat, m AS mutect, k AS strelka, count(*) AS variant_count,
       count(*) FILTER (callers_count >= 2) AS consensus_count,
       count(*) FILTER (callers_count IS DISTINCT FROM s::INT + m::INT + k::INT) AS mismatch_count,
       count(label) AS tested_count, count(*) FILTER (label = 1) AS confirmed_count
FROM (
    SELECT *, seurat IS TRUE AS s, mutect IS TRUE AS m, strelka IS TRUE AS k FROM somatic_variants
)
LEFT JOIN (SELECT * FROM latest_labels WHERE assay = 'resequencing') USING (variant_id)
GROUP BY s, m, k
