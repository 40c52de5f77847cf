SELECT sample_id, gene, ordinal, ensg, chrom, pos, ref, alt, callers_count, 'imported' AS origin
FROM vcf_entries
UNION ALL
SELECT sample_id, gene, ordinal, ensg,
       snv.chrom, snv.pos, snv.ref, snv.alt, snv.callers_count, 'stored'
FROM sample_records
WHERE sample_id NOT IN (SELECT sample_id FROM vcf_files)
