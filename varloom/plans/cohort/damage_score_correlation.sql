WITH names AS (
    SELECT unnest([
        'dbnsfp_gerp___rs', 'dbnsfp_lrt_score', 'dbnsfp_mutationassessor_score',
        'dbnsfp_fathmm_score', 'dbnsfp_gerp___nr', 'dbnsfp_cadd_raw', 'dbnsfp_mutationtaster_score',
        'dbnsfp_cadd_raw_rankscore', 'dbnsfp_cadd_phred', 'dbnsfp_metasvm_score',
        'dbnsfp_metasvm_rankscore', 'dbnsfp_metalr_score', 'dbnsfp_metalr_rankscore',
        'dbnsfp_reliability_index', 'dbnsfp_polyphen2_hdiv_score', 'dbnsfp_sift_score',
        'dbnsfp_polyphen2_hvar_score'
    ]) AS score
), measured AS (
    SELECT a.score AS score_a, b.score AS score_b, count(*) AS sites,
           if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1,
              corr(a.value, b.value), NULL) AS correlation
    FROM site_scores a JOIN site_scores b USING (chrom, pos, ref, alt)
    GROUP BY a.score, b.score
)
SELECT a.score AS score_a, b.score AS score_b, coalesce(sites, 0) AS site_count, correlation
FROM names a
JOIN names b ON a.score < b.score
LEFT JOIN measured m ON m.score_a = a.score AND m.score_b = b.score
