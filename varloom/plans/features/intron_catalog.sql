SELECT gene_id, transcript_id, seqname, strand,
       row_number() OVER (PARTITION BY gene_id, transcript_id, seqname, strand
                          ORDER BY if(strand = '-', -start_pos, start_pos))::INT AS intron_no,
       start_pos, end_pos,
       if(strand = '-', end_pos, start_pos) AS donor_pos,
       if(strand = '-', start_pos, end_pos) AS acceptor_pos
FROM introns
