SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no, effect_no) AS row_no,
       concat_ws(chr(9), *COLUMNS(* EXCLUDE (file_path, line_no, effect_no))) AS line
FROM effect_cells
