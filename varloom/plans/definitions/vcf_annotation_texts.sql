-- The 19 text values of each annotation.
WITH listed AS (
    SELECT file_path, line_no,
           unnest(string_split(info['ANN'], ',')) AS entry,
           generate_subscripts(string_split(info['ANN'], ','), 1)::INT AS effect_no
    FROM vcf_records
), pieces AS (
    SELECT *, string_split(entry, '|') AS p FROM listed
)
SELECT file_path, line_no, effect_no,
       [nullif(nullif(v, ''), '.') FOR v IN [
           p[1], p[2], p[3], p[4], p[5], p[6], p[7], p[8], split_part(p[9], '/', 1), p[10], p[11],
           split_part(p[12], '/', 1), split_part(p[12], '/', 2),
           split_part(p[13], '/', 1), split_part(p[13], '/', 2),
           split_part(p[14], '/', 1), split_part(p[14], '/', 2), p[15], p[16]]] AS part
FROM pieces
