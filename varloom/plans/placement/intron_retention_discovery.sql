WITH synonymous AS (
    SELECT * FROM annotations
    WHERE is_synonymous AND variant_id IN (SELECT variant_id FROM calls)
), assays AS (
    SELECT sample_id, chrom, pos, ref, alt,
           arg_max(label, variant_id) FILTER (assay = 'rna_splicing') AS label,
           arg_max(label, variant_id) FILTER (assay = 'resequencing') AS resequenced
    FROM somatic_variants JOIN latest_labels USING (variant_id)
    GROUP BY ALL
), evidence AS (
    SELECT chrom, pos, ref, alt, count(*) AS sample_count,
           count(*) FILTER (callers_count >= 2) AS consensus_samples,
           count(*) FILTER (resequenced = 1) AS real_samples,
           count(*) FILTER (resequenced = 0) AS artifact_samples,
           count(label) FILTER (resequenced IS DISTINCT FROM 0) AS tested_samples,
           count(*) FILTER (label = 1 AND resequenced IS DISTINCT FROM 0) AS retained_samples,
           sum(z_score) FILTER (resequenced IS DISTINCT FROM 0)
               / sqrt(count(z_score) FILTER (resequenced IS DISTINCT FROM 0)) AS rna_z_score
    FROM (SELECT DISTINCT variant_id, sample_id, chrom, pos, ref, alt, callers_count FROM synonymous)
    LEFT JOIN assays USING (sample_id, chrom, pos, ref, alt)
    LEFT JOIN imbalances USING (variant_id)
    GROUP BY ALL
), targets AS (
    SELECT chrom, pos, ref, alt, coalesce(gene, '.') AS gene,
           start_pos AS intron_start, end_pos AS intron_end,
           greatest(start_pos - pos, pos - end_pos)::INT AS distance,
           count(DISTINCT transcript_id) AS transcript_count
    FROM synonymous JOIN introns ON transcript_id = featureid AND seqname = chrom
    WHERE greatest(start_pos - pos, pos - end_pos) BETWEEN 1 AND 3
    GROUP BY ALL
), retained AS (
    SELECT DISTINCT seqname AS chrom, i.start_pos AS intron_start, i.end_pos AS intron_end
    FROM introns i JOIN exons e USING (gene_id, seqname, strand)
    WHERE e.start_pos <= i.start_pos AND i.end_pos <= e.end_pos
), weighed AS (
    SELECT t.*, sample_count, consensus_samples, real_samples, artifact_samples,
           tested_samples, retained_samples, rna_z_score,
           CASE
               WHEN artifact_samples > 0 AND real_samples = 0 THEN 'artifact'
               WHEN retained_samples > tested_samples / 2 THEN 'confirmed'
               WHEN retained_samples < tested_samples / 2 THEN 'refuted'
               WHEN abs(rna_z_score) >= 3 AND (consensus_samples > 0 OR real_samples > 0)
                   THEN 'rna_imbalance'
               ELSE 'none'
           END AS evidence,
           retained.chrom IS NULL AS novel,
           (intron_end - intron_start + 1) % 3 > 0 AS frameshift,
           EXISTS (SELECT 1 FROM gene_panels p WHERE panel = 'key_genes' AND p.gene = t.gene)
               AS key_gene
    FROM targets t
    JOIN evidence USING (chrom, pos, ref, alt)
    LEFT JOIN retained USING (chrom, intron_start, intron_end)
)
SELECT *, novel AND key_gene AND evidence IN ('confirmed', 'rna_imbalance') AS finding FROM weighed
