SELECT file_path, line_no, seqname, source, feature_type, start_pos, end_pos, score, strand, frame,
       attributes, exon_number
FROM gtf_features
