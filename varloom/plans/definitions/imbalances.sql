-- The two-proportion test of RNA against DNA for each call that has enough reads of both.
SELECT variant_id, sample_id,
       rna_alt_count / r AS rna_share, gen1_ad1 / d AS dna_share,
       if(p IN (0, 1), NULL, (rna_share - dna_share) / sqrt(p * (1 - p) * (1 / r + 1 / d)))
           AS z_score
FROM (
    SELECT *, rna_ref_count::BIGINT + rna_alt_count AS r, gen1_ad0::BIGINT + gen1_ad1 AS d,
           (rna_alt_count::BIGINT + gen1_ad1) / (r + d) AS p
    FROM calls
)
WHERE least(rna_ref_count, rna_alt_count, gen1_ad0, gen1_ad1) >= 0 AND r >= 10 AND d >= 10
