SELECT file_path, sample_id FROM vcf_files
