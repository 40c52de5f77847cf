SELECT file_path, line_no,
       CASE
           WHEN len(field) <> 9 THEN 'fields'
           WHEN (start_pos >= 1 AND end_pos >= 1) IS NOT TRUE THEN 'coordinate'
           WHEN start_pos > end_pos THEN 'order'
           WHEN field[6] <> '.' AND score IS NULL THEN 'score'
           WHEN strand NOT IN ('+', '-', '.') THEN 'strand'
           WHEN field[8] NOT IN ('0', '1', '2', '.') THEN 'frame'
           WHEN (gene_id <> '' AND transcript_id <> '') IS NOT TRUE THEN 'ids'
           WHEN exon_text IS NOT NULL AND exon_number IS NULL THEN 'exon_number'
       END AS reason,
       line
FROM gtf_features
WHERE reason IS NOT NULL
