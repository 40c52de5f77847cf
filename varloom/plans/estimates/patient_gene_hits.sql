-- The damaging and synonymous consensus sites that the test for selection starts from.
SELECT patient, geneid AS gene_id,
       count(*) FILTER (is_damaging) AS damaging, count(*) FILTER (NOT is_damaging) AS synonymous
FROM (
    SELECT coalesce('patient ' || patient_id, 'sample ' || sample_id) AS patient,
           geneid, chrom, pos, ref, alt,
           bool_or(impact IN ('HIGH', 'MODERATE')) IS TRUE AS is_damaging
    FROM annotations LEFT JOIN tumor_samples USING (sample_id)
    WHERE callers_count >= 2 AND (is_synonymous OR impact IN ('HIGH', 'MODERATE'))
    GROUP BY ALL
)
GROUP BY ALL
