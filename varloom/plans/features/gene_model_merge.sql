WITH earlier AS (
    SELECT gene_id, transcript_id, list_sort(list((seqname, strand, start_pos, end_pos))) AS parts
    FROM exons
    WHERE gene_id <> '' AND transcript_id <> ''
    GROUP BY ALL
), later AS (
    SELECT gene_id, transcript_id,
           list_sort(list(DISTINCT (seqname, strand, start_pos, end_pos))) AS parts
    FROM gtf_features
    WHERE feature_type = 'exon' AND gene_id <> '' AND transcript_id <> '' AND start_pos <= end_pos
    GROUP BY ALL
)
SELECT gene_id, transcript_id,
       CASE
           WHEN earlier.parts IS NULL THEN 'added'
           WHEN earlier.parts = later.parts THEN 'unchanged'
           WHEN later.parts IS NOT NULL THEN 'changed'
           WHEN count(later.parts) OVER (PARTITION BY gene_id) > 0 THEN 'removed'
           ELSE 'kept'
       END AS status,
       coalesce(len(earlier.parts), 0) AS old_exons,
       if(status = 'kept', old_exons, coalesce(len(later.parts), 0)) AS new_exons
FROM earlier FULL JOIN later USING (gene_id, transcript_id)
