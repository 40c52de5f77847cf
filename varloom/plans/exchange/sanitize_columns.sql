SELECT *
FROM effect_cells AS cells(
    file_path, line_no, effect_no, "CHROM", "POS", "ID", "REF", "ALT", "1000G", "COSMIC_C",
    "COSMIC_NC", "DB", "NHLBI", "CALLERS_COUNT", "SEURAT", "MUTECT", "STRELKA", "RNA_REF_COUNT",
    "RNA_ALT_COUNT", "RNA_ALT_FREQ", "GEN[0]AD[0]", "GEN[0]AD[1]", "GEN[0]AR", "GEN[0]DP",
    "GEN[1]AD[0]", "GEN[1]AD[1]", "GEN[1]AR", "GEN[1]DP", "dbNSFP_GERP___RS", "dbNSFP_LRT_score",
    "dbNSFP_MutationAssessor_score", "dbNSFP_FATHMM_score", "dbNSFP_GERP___NR", "dbNSFP_CADD_raw",
    "dbNSFP_MutationTaster_score", "dbNSFP_CADD_raw_rankscore", "dbNSFP_CADD_phred",
    "dbNSFP_MetaSVM_score", "dbNSFP_MetaSVM_rankscore", "dbNSFP_MetaSVM_pred",
    "dbNSFP_MetaLR_score", "dbNSFP_MetaLR_rankscore", "dbNSFP_MetaLR_pred",
    "dbNSFP_Reliability_index", "dbNSFP_Interpro_domain", "dbNSFP_Polyphen2_HDIV_score",
    "dbNSFP_SIFT_score", "dbNSFP_Polyphen2_HVAR_score", "dbNSFP_Polyphen2_HVAR_pred",
    "ANN[*]ALLELE", "ANN[*]EFFECT", "ANN[*]IMPACT", "ANN[*]GENE", "ANN[*]GENEID", "ANN[*]FEATURE",
    "ANN[*]FEATUREID", "ANN[*]BIOTYPE", "ANN[*]RANK", "ANN[*]HGVS_C", "ANN[*]HGVS_P",
    "ANN[*]CDNA_POS", "ANN[*]CDNA_LEN", "ANN[*]CDS_POS", "ANN[*]CDS_LEN", "ANN[*]AA_POS",
    "ANN[*]AA_LEN", "ANN[*]DISTANCE", "ANN[*]ERRORS", "LOF[*]GENE", "LOF[*]GENEID", "LOF[*]NUMTR",
    "LOF[*]PERC"
)
