SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS record_no,
       callers_count, line
FROM vcf_variants
WHERE callers_count >= 2
