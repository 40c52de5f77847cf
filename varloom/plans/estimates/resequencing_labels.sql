-- The rows of call_confidence_model without their probability.
SELECT variant_id, label
FROM somatic_variants
LEFT JOIN (SELECT * FROM latest_labels WHERE assay = 'resequencing') USING (variant_id)
