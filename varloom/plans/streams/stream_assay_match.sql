SELECT DISTINCT variant_id, assay, reported_at, outcome, sample_id, imported_at
FROM assay_labels JOIN somatic_variants USING (variant_id)
WHERE outcome IS NOT NULL
  AND epoch_us(reported_at) - epoch_us(imported_at) BETWEEN -24 * 3600000000 AND 336 * 3600000000
