SELECT sample_id, gene, ordinal, ensg, snv.chrom, snv.pos, snv.ref, snv.alt FROM sample_records
UNION ALL
SELECT sample_id, gene, ordinal, ensg, snv.chrom, snv.pos, snv.ref, snv.alt FROM record_updates
