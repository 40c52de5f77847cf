SELECT sample_id, gene, ordinal, ensg, snv.chrom, snv.pos, snv.ref, snv.alt, update_id, issued_at
FROM updated_entries
