WITH writes AS (
    SELECT sample_id, gene, ordinal, pos, NULL AS update_id, NULL AS issued_at FROM vcf_entries
    UNION ALL
    SELECT sample_id, gene, ordinal, snv.pos, NULL, NULL FROM sample_records
    WHERE sample_id NOT IN (SELECT sample_id FROM vcf_files)
    UNION ALL
    SELECT sample_id, gene, ordinal, snv.pos, update_id, issued_at FROM record_updates
    WHERE snv IS NOT NULL
), latest AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY sample_id, gene, ordinal ORDER BY issued_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT gene, sample_id, count(*) AS entry_count, count(update_id) AS updated_count,
       min(pos) AS min_pos, max(pos) AS max_pos
FROM latest
GROUP BY ALL
