SELECT row_number() OVER (ORDER BY file_path, line_no) AS variant_id,
       v.sample_id, v.chrom, v.pos, ref, alt, callers_count, gene
FROM vcf_variants v JOIN vcf_effects USING (file_path, line_no)
WHERE effect_no <= 1
