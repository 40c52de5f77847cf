SELECT variant_id, gene_id, transcript_id, strand, start_pos AS exon_start, end_pos AS exon_end,
       least(pos + greatest(length(ref), 1) - 1, end_pos) - greatest(pos, start_pos) + 1
           AS overlap_bases
FROM somatic_variants JOIN exons ON seqname = chrom
WHERE overlap_bases > 0
