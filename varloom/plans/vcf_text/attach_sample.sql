SELECT file_path, line_no, sample_id FROM vcf_records
