WITH alleles AS (
    SELECT *, upper(ref) AS r, unnest(string_split(upper(alt), ',')) AS a,
           generate_subscripts(string_split(alt, ','), 1)::INT AS allele_no
    FROM calls
    WHERE callers_count > 1
), trimmed AS (
    SELECT *,
           least(length(r), length(a)) AS shortest,
           list_max([n FOR n IN range(shortest + 1) IF left(r, n) = left(a, n)]) AS head,
           list_max([n FOR n IN range(shortest - head + 1) IF right(r, n) = right(a, n)]) AS tail,
           r[head + 1:length(r) - tail] AS lost,
           a[head + 1:length(a) - tail] AS gained,
           if(contains(alt, ','), [e FOR e IN ann IF upper(e.allele) = a], ann)[1] AS own,
           string_split(own['effect'], '&') AS terms
    FROM alleles
    WHERE r <> a AND regexp_full_match(r, '[ACGT]+') AND regexp_full_match(a, '[ACGT]+')
)
SELECT variant_id, allele_no, coalesce(own.gene, 'Unknown') AS hugo_symbol, chrom AS chromosome,
       if(lost = '', pos + head - 1, pos + head) AS start_position,
       if(lost = '', pos + head, pos + head + length(lost) - 1) AS end_position,
       CASE
           WHEN terms && ['splice_acceptor_variant', 'splice_donor_variant', 'exon_loss_variant',
                          'transcript_ablation'] THEN 'Splice_Site'
           WHEN terms && ['stop_gained'] THEN 'Nonsense_Mutation'
           WHEN terms && ['frameshift_variant']
               THEN if(length(gained) > length(lost), 'Frame_Shift_Ins', 'Frame_Shift_Del')
           WHEN terms && ['stop_lost'] THEN 'Nonstop_Mutation'
           WHEN terms && ['start_lost', 'initiator_codon_variant'] THEN 'Translation_Start_Site'
           WHEN contains(own.effect, 'inframe_insertion') THEN 'In_Frame_Ins'
           WHEN contains(own.effect, 'inframe_deletion') THEN 'In_Frame_Del'
           WHEN terms && ['missense_variant', 'coding_sequence_variant', 'protein_altering_variant']
               THEN 'Missense_Mutation'
           WHEN terms && ['splice_region_variant'] THEN 'Splice_Region'
           WHEN terms && ['synonymous_variant', 'stop_retained_variant', 'start_retained_variant']
               THEN 'Silent'
           WHEN contains(own.effect, '5_prime_UTR') THEN '5''UTR'
           WHEN contains(own.effect, '3_prime_UTR') THEN '3''UTR'
           WHEN contains(own.effect, 'non_coding') THEN 'RNA'
           WHEN terms && ['intron_variant', 'intragenic_variant'] THEN 'Intron'
           WHEN terms && ['upstream_gene_variant'] THEN '5''Flank'
           WHEN terms && ['downstream_gene_variant'] THEN '3''Flank'
           WHEN contains(own.effect, 'intergenic') THEN 'IGR'
           ELSE 'Targeted_Region'
       END AS variant_classification,
       CASE
           WHEN length(gained) > length(lost) THEN 'INS'
           WHEN length(gained) < length(lost) THEN 'DEL'
           ELSE coalesce(['SNP', 'DNP', 'TNP'][length(lost)], 'ONP')
       END AS variant_type,
       coalesce(nullif(lost, ''), '-') AS reference_allele,
       coalesce(nullif(gained, ''), '-') AS tumor_seq_allele2,
       sample_id AS tumor_sample_barcode, own.featureid AS transcript_id, own.hgvs_p AS hgvsp,
       gen1_ad0 AS t_ref_count, gen1_ad1 AS t_alt_count
FROM trimmed
