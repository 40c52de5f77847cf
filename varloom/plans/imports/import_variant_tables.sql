WITH complete AS (
    SELECT *, [nullif(nullif(f, ''), '.') FOR f IN string_split(line, chr(9))] AS field,
           [nullif(nullif(split_part(f, ',', 1), ''), '.') FOR f IN field] AS first_item
    FROM extract_lines
    WHERE layout = 'variant' AND line_no > 1 AND len(field) = 68
)
SELECT sample_id, coalesce(first_item[49], '.') AS gene,
       row_number() OVER (PARTITION BY sample_id, gene ORDER BY file_path, line_no)::INT AS ordinal,
       first_item[50] AS ensg,
       first_item[47] AS effect,
       field[1] AS chrom,
       TRY_CAST(regexp_extract(field[2], '^[+-]?[0-9]+$') AS BIGINT) AS pos,
       field[3] AS id,
       field[4] AS ref,
       field[5] AS alt,
       TRY_CAST(regexp_extract(field[10], '^[+-]?[0-9]+$') AS INT) AS callers_count,
       field[66] AS lof_geneid
FROM complete
