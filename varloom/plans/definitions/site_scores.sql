-- The greatest finite value of each site and numeric score.
SELECT chrom, pos, ref, alt, score, max(item) AS value
FROM (
    SELECT chrom, pos, ref, alt, score, unnest(items) AS item
    FROM somatic_variants
    UNPIVOT (items FOR score IN (
        dbnsfp_gerp___rs, dbnsfp_lrt_score, dbnsfp_mutationassessor_score, dbnsfp_fathmm_score,
        dbnsfp_gerp___nr, dbnsfp_cadd_raw, dbnsfp_mutationtaster_score, dbnsfp_cadd_raw_rankscore,
        dbnsfp_cadd_phred, dbnsfp_metasvm_score, dbnsfp_metasvm_rankscore, dbnsfp_metalr_score,
        dbnsfp_metalr_rankscore, dbnsfp_reliability_index, dbnsfp_polyphen2_hdiv_score,
        dbnsfp_sift_score, dbnsfp_polyphen2_hvar_score
    ))
)
WHERE isfinite(item)
GROUP BY ALL
