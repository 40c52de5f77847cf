SELECT file_path, line_no, lof_no, sample_id, chrom, pos, gene, geneid, numtr, perc
FROM vcf_losses JOIN vcf_variants USING (file_path, line_no)
