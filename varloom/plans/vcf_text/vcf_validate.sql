SELECT file_path, line_no,
       CASE
           WHEN len(field) < 8 THEN 'short'
           WHEN pos IS NULL OR pos < 1 THEN 'pos'
           WHEN ref IS NULL OR NOT regexp_full_match(ref, '[ACGTNacgtn]+') THEN 'ref'
           WHEN callers_count IS NULL THEN 'callers'
           WHEN len(field) <> 11 THEN 'genotypes'
           WHEN list_bool_or([len(string_split(a, '|')) <> 16
                              FOR a IN string_split(info['ANN'], ',')]) THEN 'ann'
       END AS reason,
       line
FROM vcf_records JOIN vcf_variants USING (file_path, line_no, line)
WHERE reason IS NOT NULL
