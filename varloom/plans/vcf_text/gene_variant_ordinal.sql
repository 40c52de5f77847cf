SELECT file_path, line_no, sample_id, gene, ordinal FROM vcf_entries
