SELECT variant_id, sample_id, synonymous, rna_share, dna_share, z_score
FROM imbalances
JOIN (
    SELECT variant_id, bool_or(is_synonymous) AS synonymous
    FROM annotations
    WHERE is_splice
    GROUP BY variant_id
) USING (variant_id)
