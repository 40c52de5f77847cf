-- The rows of splice_damage_model without their probability.
SELECT variant_id, bool_or(is_synonymous) AS synonymous, label
FROM annotations
LEFT JOIN (SELECT * FROM latest_labels WHERE assay = 'rna_splicing') USING (variant_id)
WHERE is_splice
GROUP BY ALL
