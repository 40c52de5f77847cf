-- The strata that review_sample draws from.
SELECT coalesce(ann[1].impact, '.') AS impact, callers_count >= 2 IS TRUE AS consensus,
       list(variant_id ORDER BY variant_id) AS variant_ids
FROM somatic_variants
GROUP BY ALL
