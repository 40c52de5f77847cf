SELECT sample_id,
       row_number() OVER (
           PARTITION BY sample_id ORDER BY cadd_phred DESC, sift_score NULLS LAST, variant_id
       )::INT AS place,
       variant_id, ann[1].gene AS gene, ann[1].effect AS effect, cadd_phred, sift_score
FROM (
    SELECT *, list_max([x FOR x IN dbnsfp_cadd_phred IF isfinite(x)]) AS cadd_phred,
           list_min([x FOR x IN dbnsfp_sift_score IF isfinite(x)]) AS sift_score
    FROM calls
)
WHERE callers_count >= 2 AND in_1000g IS NOT TRUE AND nhlbi IS NOT TRUE AND cadd_phred IS NOT NULL
QUALIFY place <= 10
