SELECT file_path, line_no, COLUMNS('^gen[01]_') FROM vcf_variants
