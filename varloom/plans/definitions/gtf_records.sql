-- GTF records with their fields as text and typed.
SELECT file_path, line_no, line,
       string_split(line, chr(9)) AS field,
       field[1] AS seqname,
       field[2] AS source,
       field[3] AS feature_type,
       TRY_CAST(regexp_extract(field[4], '^[+-]?[0-9]+$') AS BIGINT) AS start_pos,
       TRY_CAST(regexp_extract(field[5], '^[+-]?[0-9]+$') AS BIGINT) AS end_pos,
       TRY_CAST(regexp_extract(field[6], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS score,
       field[7] AS strand,
       TRY_CAST(regexp_extract(field[8], '^[+-]?[0-9]+$') AS INT) AS frame,
       field[9] AS attribute_text
FROM gtf_lines
WHERE line NOT LIKE '#%' AND trim(line, ' ' || chr(9)) <> ''
