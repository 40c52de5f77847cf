SELECT sample_id, gene, ordinal, ensg, chrom, pos, ref, alt, callers_count FROM vcf_entries
