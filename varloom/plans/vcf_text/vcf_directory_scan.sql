WITH counted AS (
    SELECT file_path, sample_id, id_from_header,
           count(*) FILTER (line LIKE '#%') AS header_lines,
           count(*) FILTER (trim(line, ' ' || chr(9)) = '') AS blank_lines,
           count(*) - header_lines - blank_lines AS record_lines
    FROM vcf_lines JOIN vcf_files USING (file_path)
    GROUP BY file_path, sample_id, id_from_header
)
SELECT file_path, sample_id IS NOT NULL AS accepted, sample_id, id_from_header,
       header_lines, blank_lines, record_lines
FROM (SELECT DISTINCT file_path FROM vcf_lines) LEFT JOIN counted USING (file_path)
