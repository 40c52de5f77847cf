-- The VCF files of the import folder with their sample ids.
SELECT file_path,
       coalesce(header_id, file_path[:-5]) AS sample_id,
       header_id IS NOT NULL AS id_from_header
FROM (
    SELECT file_path,
           arg_min(line, line_no) FILTER (line LIKE '#%' AND line LIKE '%SnpEffCmd=%') AS command,
           string_split(string_split(command, ' ')[-2], '-')[2] AS tumor,
           nullif(array_to_string(string_split(tumor, '_')[:4], '_'), '') AS header_id
    FROM vcf_lines
    WHERE file_path LIKE '%.vcf' AND file_path NOT LIKE '%/%'
    GROUP BY file_path
)
