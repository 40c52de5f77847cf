-- VCF records as text: `field` and the maps `info`, `normal` and `tumor` have null for missing.
WITH split AS (
    SELECT file_path, line_no, sample_id, line,
           [nullif(nullif(f, ''), '.') FOR f IN string_split(line, chr(9))] AS field
    FROM vcf_lines JOIN vcf_files USING (file_path)
    WHERE line NOT LIKE '#%' AND trim(line, ' ' || chr(9)) <> ''
), keyed AS (
    SELECT *,
           list_reverse(string_split(coalesce(field[8], ''), ';')) AS entries,
           [split_part(e, '=', 1) FOR e IN entries] AS info_keys,
           [nullif(nullif(regexp_extract(e, '(?s)=(.*)', 1), ''), '.')
            FOR e IN entries] AS info_values,
           string_split(field[9], ':') AS format,
           [nullif(nullif(v, ''), '.') FOR v IN string_split(field[10], ':')] AS normal_values,
           [nullif(nullif(v, ''), '.') FOR v IN string_split(field[11], ':')] AS tumor_values
    FROM split
)
SELECT file_path, line_no, sample_id, line, field, info_keys,
       map_from_entries([(k, info_values[list_position(info_keys, k)])
                         FOR k IN list_distinct(info_keys)]) AS info,
       map_from_entries([
           (k, normal_values[len(format) + 1 - list_position(list_reverse(format), k)])
           FOR k IN list_distinct(format)
       ]) AS normal,
       map_from_entries([
           (k, tumor_values[len(format) + 1 - list_position(list_reverse(format), k)])
           FOR k IN list_distinct(format)
       ]) AS tumor
FROM keyed
