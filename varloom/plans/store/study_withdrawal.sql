WITH withdrawn AS (
    SELECT sample_id FROM tumor_samples
    WHERE study = 'TUSQ' OR patient_id IN (SELECT patient_id FROM tumor_samples WHERE study = 'TUSQ')
), held AS (
    SELECT 'tumor_samples' AS collection, sample_id FROM tumor_samples
    UNION ALL SELECT 'somatic_variants', sample_id FROM somatic_variants
    UNION ALL SELECT 'sample_records', sample_id FROM sample_records
    UNION ALL SELECT 'record_updates', sample_id FROM record_updates
    UNION ALL SELECT 'assay_labels', coalesce(sample_id, '.')
    FROM assay_labels LEFT JOIN somatic_variants USING (variant_id)
)
SELECT collection, sample_id, count(*) AS rows_before,
       count(*) FILTER (sample_id NOT IN (SELECT sample_id FROM withdrawn)) AS rows_after
FROM held
GROUP BY collection, sample_id
