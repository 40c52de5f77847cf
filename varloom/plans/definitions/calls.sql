-- The last stored row of each sample and site.
SELECT *
FROM somatic_variants
WHERE variant_id IN (
    SELECT max(variant_id) FROM somatic_variants GROUP BY sample_id, chrom, pos, ref, alt
)
