SELECT file_path, line_no, sample_id, chrom, pos, id, ref, alt, in_1000g, cosmic, cosmic_c,
       cosmic_nc, db, nhlbi, callers_count, seurat, mutect, strelka, rna_ref_count, rna_alt_count,
       rna_alt_freq
FROM vcf_variants
