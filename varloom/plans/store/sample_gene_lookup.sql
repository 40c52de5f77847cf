WITH entries AS (
    SELECT sample_id, gene, ordinal, ensg, snv.chrom, snv.pos, snv.ref, snv.alt FROM sample_records
)
SELECT 'sample' AS request, * FROM entries WHERE sample_id = 'ORVA_0001_1_BM'
UNION ALL
SELECT 'gene', * FROM entries WHERE gene = 'LAKABI.13'
UNION ALL
SELECT 'both', * FROM entries
WHERE sample_id = 'ORVA_0001_1_BM'
  AND gene IN (SELECT gene FROM gene_panels WHERE panel = 'key_genes')
