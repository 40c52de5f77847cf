-- Consensus records, numbered within their sample and first gene.
SELECT v.*, coalesce(e.gene, '.') AS gene, e.geneid AS ensg, e.effect,
       row_number() OVER (PARTITION BY v.sample_id, e.gene ORDER BY file_path, line_no)::INT
           AS ordinal
FROM vcf_variants v JOIN vcf_effects e USING (file_path, line_no)
WHERE callers_count >= 2 AND effect_no <= 1
