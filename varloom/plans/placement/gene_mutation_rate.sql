WITH sizes AS (
    SELECT gene_id, sum(end_pos - start_pos + 1)::BIGINT AS footprint_bases
    FROM footprints
    GROUP BY gene_id
), hits AS (
    SELECT DISTINCT gene_id, variant_id, sample_id
    FROM calls JOIN exons ON seqname = chrom AND pos BETWEEN start_pos AND end_pos
    WHERE callers_count >= 2
)
SELECT gene_id, footprint_bases, count(variant_id) AS call_count,
       count(DISTINCT sample_id) AS sample_count,
       1000 * call_count / footprint_bases AS calls_per_kb
FROM sizes LEFT JOIN hits USING (gene_id)
GROUP BY gene_id, footprint_bases
