SELECT file_path, line_no, transcript_id, i.start_pos AS intron_start, i.end_pos AS intron_end,
       e.sample_id, gene, e.chrom, e.pos,
       greatest(i.start_pos - e.pos, e.pos - i.end_pos)::INT AS distance, rna_alt_freq,
       EXISTS (SELECT 1 FROM gene_panels p WHERE panel = 'key_genes' AND p.gene = e.gene)
           AS key_gene
FROM vcf_effects e
JOIN vcf_variants USING (file_path, line_no)
JOIN introns i ON i.transcript_id = e.featureid AND i.seqname = e.chrom
WHERE callers_count >= 2 AND list_contains(string_split(effect, '&'), 'synonymous_variant')
  AND (i.start_pos - e.pos BETWEEN 1 AND 3 OR e.pos - i.end_pos BETWEEN 1 AND 3)
QUALIFY row_number() OVER (
    PARTITION BY file_path, line_no, transcript_id, i.start_pos, i.end_pos ORDER BY effect_no
) = 1
