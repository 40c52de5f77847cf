SELECT file_path, line_no,
       max(effect_no) OVER (PARTITION BY file_path, line_no) AS annotation_count,
       * EXCLUDE (file_path, line_no, effect_no, sample_id, chrom, pos)
FROM vcf_effects
QUALIFY effect_no <= 1
