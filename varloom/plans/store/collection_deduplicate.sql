SELECT sample_id, chrom, pos, ref, alt, variant_id, callers_count, gen1_ar,
       count(*) OVER copies AS copy_count,
       min(imported_at) OVER copies AS first_imported_at
FROM somatic_variants
WINDOW copies AS (PARTITION BY sample_id, chrom, pos, ref, alt)
QUALIFY variant_id = max(variant_id) OVER copies
