SELECT file_path, line_no, attribute_key, value, exon_number
FROM gtf_pairs JOIN gtf_features USING (file_path, line_no)
