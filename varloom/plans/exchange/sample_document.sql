WITH genes AS (
    SELECT sample_id, gene,
           list({'label': '#' || ordinal, 'pos': snv.pos} ORDER BY ordinal) AS entries
    FROM sample_records
    GROUP BY ALL
)
SELECT sample_id, count(gene) AS gene_count,
       coalesce(sum(len(entries)), 0)::BIGINT AS entry_count,
       coalesce(list(struct_pack(gene, entries) ORDER BY gene) FILTER (gene IS NOT NULL), [])
           AS genes
FROM (SELECT sample_id FROM tumor_samples UNION SELECT sample_id FROM sample_records)
LEFT JOIN genes USING (sample_id)
GROUP BY sample_id
