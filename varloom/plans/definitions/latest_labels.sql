-- The latest decided outcome of each variant and assay; 1 wins at equal times.
SELECT variant_id, assay, outcome AS label
FROM assay_labels
WHERE outcome IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY variant_id, assay ORDER BY reported_at DESC, outcome DESC
) = 1
