-- The genes in which each sample is mutated.
SELECT DISTINCT sample_id, gene
FROM annotations
WHERE gene IS NOT NULL AND impact IN ('HIGH', 'MODERATE')
