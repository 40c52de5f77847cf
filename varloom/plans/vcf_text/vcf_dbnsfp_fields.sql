SELECT file_path, line_no, COLUMNS('^dbnsfp_') FROM vcf_variants
