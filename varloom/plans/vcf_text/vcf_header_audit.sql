WITH per_record AS (
    SELECT file_path, line_no, info_key, count(*) AS occurrences
    FROM (SELECT file_path, line_no, unnest(info_keys) AS info_key FROM vcf_records)
    WHERE info_key <> ''
    GROUP BY ALL
), per_file AS (
    SELECT file_path, info_key, count(*) AS records, count(*) FILTER (occurrences > 1) AS repeats
    FROM per_record
    GROUP BY ALL
)
SELECT info_key,
       sum(records)::BIGINT AS record_count,
       sum(repeats)::BIGINT AS repeated_count,
       count(*) AS file_count,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM vcf_lines h
           WHERE h.file_path = f.file_path AND starts_with(h.line, '##INFO=<ID=' || info_key || ',')
       )) AS undeclared_files
FROM per_file f
GROUP BY info_key
