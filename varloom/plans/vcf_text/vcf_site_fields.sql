SELECT file_path, line_no, chrom, pos, id, ref, alt FROM vcf_variants
