SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS row_no,
       concat_ws(chr(9), *COLUMNS(* EXCLUDE (file_path, line_no))) AS line
FROM variant_cells
SEMI JOIN (SELECT * FROM vcf_variants WHERE callers_count >= 2) USING (file_path, line_no)
