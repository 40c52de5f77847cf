WITH effects AS (
    SELECT sample_id, file_path, line_no,
           field[list_position(names, 'POS')] AS pos,
           field[list_position(names, 'ANN[*]GENE')] AS gene,
           field[list_position(names, 'ANN[*]GENEID')] AS geneid,
           field[list_position(names, 'ANN[*]EFFECT')] AS effect
    FROM table_lines
    WHERE layout = 'effect' AND list_unique(names) = len(names)
      AND list_has_all(names, ['POS', 'ANN[*]GENE', 'ANN[*]GENEID', 'ANN[*]EFFECT'])
)
SELECT sample_id, replace(gene, '.', '') AS gene_key,
       first(gene ORDER BY file_path, line_no) AS gene,
       first(geneid ORDER BY file_path, line_no) AS ensg,
       string_agg(effect, ',' ORDER BY file_path, line_no) AS effect,
       string_agg(pos, ',' ORDER BY file_path, line_no) AS positions,
       count(*) AS snv_count
FROM effects
GROUP BY 1, 2
