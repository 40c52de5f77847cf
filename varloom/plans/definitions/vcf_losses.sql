-- One row per loss-of-function entry, as text in `part` and typed.
SELECT file_path, line_no, lof_no,
       [nullif(nullif(v, ''), '.')
        FOR v IN string_split(regexp_replace(entry, '[()]', '', 'g'), '|')] AS part,
       part[1] AS gene,
       part[2] AS geneid,
       TRY_CAST(regexp_extract(part[3], '^[+-]?[0-9]+$') AS INT) AS numtr,
       TRY_CAST(regexp_extract(part[4], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS perc
FROM (
    SELECT file_path, line_no,
           unnest(string_split(info['LOF'], ',')) AS entry,
           generate_subscripts(string_split(info['LOF'], ','), 1)::INT AS lof_no
    FROM vcf_records
)
