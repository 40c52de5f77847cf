WITH keyed AS (
    SELECT *, string_split(field[9], ':') AS format,
           len(format) + 1 - list_position(list_reverse(format), 'DP') AS place
    FROM vcf_records
)
SELECT file_path, line_no,
       coalesce(field[6], '.') AS qual,
       coalesce(field[7], '.') AS filter,
       coalesce(map_contains(info, 'SOMATIC'), false)::VARCHAR AS somatic,
       coalesce(map_contains(info, 'DBX'), false)::VARCHAR AS dbx,
       coalesce(info['NOTE'], '.') AS note,
       coalesce(info['PRIOR_CALLERS_COUNT'], '.') AS prior_callers_count,
       coalesce(nullif(string_split(split_part(info['ANN'], ',', 1), '|')[4], ''), '.') AS first_gene,
       coalesce(nullif(array_to_string(
           [coalesce(nullif(string_split(g, ':')[place], ''), '.') FOR g IN field[10:]], ','
       ), ''), '.') AS depths
FROM keyed
