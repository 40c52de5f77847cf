SELECT file_path, line_no, sample_id, layout,
       cell['CHROM'] AS chrom,
       TRY_CAST(regexp_extract(cell['POS'], '^[+-]?[0-9]+$') AS BIGINT) AS pos,
       cell['REF'] AS ref,
       cell['ALT'] AS alt,
       CASE cell['COSMIC'] WHEN 'true' THEN true WHEN 'false' THEN false END AS cosmic,
       CASE cell['COSMIC_C'] WHEN 'true' THEN true WHEN 'false' THEN false END AS cosmic_c,
       CASE cell['COSMIC_NC'] WHEN 'true' THEN true WHEN 'false' THEN false END AS cosmic_nc,
       TRY_CAST(regexp_extract(cell['CALLERS_COUNT'], '^[+-]?[0-9]+$') AS INT) AS callers_count,
       TRY_CAST(regexp_extract(cell['GEN[1]AR'], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
           AS gen1_ar,
       cell['ANN[*]GENE'] AS genes,
       cell['ANN[*]EFFECT'] AS effects
FROM (
    SELECT *,
           map_from_entries([
               (n, nullif(nullif(field[-list_position(list_reverse(names), n)], ''), '.'))
               FOR n IN list_distinct(names)
           ]) AS cell
    FROM table_lines
)
