-- The rows of damage_score_imputation without their prediction.
SELECT chrom, pos, ref, alt, max(value) FILTER (score = 'dbnsfp_cadd_phred') AS observed
FROM site_scores
GROUP BY ALL
HAVING bool_or(score NOT LIKE '%cadd%')
