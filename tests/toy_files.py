"""Synthetic VCF and GTF test data, small enough to verify results by hand."""

_CODING = "1\tprotein_coding"
TOY_GTF = [
    "#!genome-build toy",
    f'{_CODING}\texon\t100\t200\t.\t+\t.\tgene_id "G1"; transcript_id "T1"; exon_number "1";',
    f'{_CODING}\texon\t100\t200\t.\t+\t.\tgene_id "G1"; transcript_id "T2"; exon_number "1";',
    f'{_CODING}\tCDS\t150\t200\t0.5\t+\t0\tgene_id "G1"; tag "a"; tag "b";',
    f'{_CODING}\tstart_codon\t150\t152\t.\t+\t0\tgene_id "G1"; note ""; transcript_id "T1";',
    f'{_CODING}\texon\t1000\t1399\t.\t+\t.\tgene_id "G1"; transcript_id "T1"; exon_number 2;',
    f'{_CODING}\texon\t2000\t2400\t.\t+\t.\tgene_id "G1"; transcript_id "T1";',
    'X\tlincRNA\texon\t10\t40\t.\t-\t.\tgene_id "G2"; gene_name "BETA.1"; note "x; y";',
]

TOY_SAMPLE = "STUDY_0001_1_BM"
TOY_HEADER = [
    "##fileformat=VCFv4.1",
    '##SnpEffCmd="SnpEff toy /in/STUDY_0001_1_PB_Whole-STUDY_0001_1_BM_Sorted.merged.vcf "',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tNORMAL\tTUMOR",
]
TOY_RECORDS = [
    "1\t199\trs1\tC\tT\t.\tPASS\tCALLERS_COUNT=3;DB;SEURAT;MUTECT;STRELKA;dbNSFP_SIFT_score=0.1,.;"
    "ANN=T|splice_region_variant&synonymous_variant|LOW|ALPHA|G1|transcript|T1|protein_coding|1/3|"
    "c.51C>T|p.Ala17Ala|100/902|51/600|17/199||,T|synonymous_variant|LOW|ALPHA|G1"
    "\tGT:AD:AR:DP\t0/0:30,0:0.0:30\t0/1:15,5:0.25:20",
    "1\t1100\t.\tG\tA\t.\tPASS\tCALLERS_COUNT=2;ANN=A|stop_gained|HIGH|ALPHA|G1,"
    "A|upstream_gene_variant|MODIFIER|BETA.1|G2;LOF=(ALPHA|G1|2|0.50)"
    "\tGT:DP:AD\t0/0:12:12,0\t0/1:9",
    "1\t5000\t.\tA\tC,G\t.\tPASS\tCALLERS_COUNT=1;ANN=C|missense_variant|MODERATE|BETA1|G3"
    "\tGT\t0/0\t1/2",
    "1\t160\t.\tT\tC\t.\tPASS\tCALLERS_COUNT=12;ANN=C|synonymous_variant|LOW|ALPHA|G1"
    "\tGT\t0/0\t0/1",
    "2\t10\t.\tG\tT\t.\tPASS\t.\tGT\t0/0\t0/1",
    "X\t20\t.\tGA\tG\t.\tLowQual\tCALLERS_COUNT=2\tGT\t0/0\t0/1",
]
TOY_VCF = TOY_HEADER + TOY_RECORDS
