WITH effects AS (
    SELECT file_path, line_no,
           list(struct_pack(
               allele, effect, impact, gene, geneid, feature, featureid, biotype, rank, hgvs_c,
               hgvs_p, cdna_pos, cdna_len, cds_pos, cds_len, aa_pos, aa_len, distance, errors
           ) ORDER BY effect_no) AS ann
    FROM vcf_effects
    WHERE effect_no > 0
    GROUP BY ALL
), losses AS (
    SELECT file_path, line_no, list(struct_pack(gene, geneid, numtr, perc) ORDER BY lof_no) AS lof
    FROM vcf_losses
    GROUP BY ALL
)
SELECT file_path, line_no, sample_id, coalesce(ann[1].gene, '.') AS gene, ann[1].geneid AS ensg,
       struct_pack(
           chrom, pos, id, ref, alt, in_1000g, cosmic, cosmic_c, cosmic_nc, db, nhlbi,
           callers_count, seurat, mutect, strelka, rna_ref_count, rna_alt_count, rna_alt_freq,
           gen0_ad0, gen0_ad1, gen0_ar, gen0_dp, gen1_ad0, gen1_ad1, gen1_ar, gen1_dp,
           dbnsfp_gerp___rs, dbnsfp_lrt_score, dbnsfp_mutationassessor_score, dbnsfp_fathmm_score,
           dbnsfp_gerp___nr, dbnsfp_cadd_raw, dbnsfp_mutationtaster_score,
           dbnsfp_cadd_raw_rankscore, dbnsfp_cadd_phred, dbnsfp_metasvm_score,
           dbnsfp_metasvm_rankscore, dbnsfp_metasvm_pred, dbnsfp_metalr_score,
           dbnsfp_metalr_rankscore, dbnsfp_metalr_pred, dbnsfp_reliability_index,
           dbnsfp_interpro_domain, dbnsfp_polyphen2_hdiv_score, dbnsfp_sift_score,
           dbnsfp_polyphen2_hvar_score, dbnsfp_polyphen2_hvar_pred, ann, lof
       ) AS snv
FROM vcf_variants
LEFT JOIN effects USING (file_path, line_no)
LEFT JOIN losses USING (file_path, line_no)
