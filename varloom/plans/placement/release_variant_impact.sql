WITH parts AS (
    SELECT DISTINCT * FROM (
        SELECT 'stored' AS origin, gene_id, transcript_id, seqname, strand, feature_type,
               start_pos, end_pos
        FROM stored_features
        UNION ALL
        SELECT 'release', gene_id, transcript_id, seqname, strand, feature_type, start_pos, end_pos
        FROM gtf_features
    )
    WHERE feature_type IN ('exon', 'CDS') AND gene_id <> '' AND transcript_id <> ''
      AND start_pos <= end_pos
), released AS (
    SELECT gene_id FROM parts WHERE origin = 'release' AND feature_type = 'exon'
), models AS (
    SELECT 'old' AS model, * FROM parts WHERE origin = 'stored'
    UNION ALL
    SELECT 'new', * FROM parts
    WHERE origin = if(gene_id IN (SELECT gene_id FROM released), 'release', 'stored')
), gaps AS (
    SELECT model, gene_id, seqname, a.end_pos + 1 AS start_pos, min(b.start_pos) - 1 AS end_pos
    FROM models a JOIN models b USING (model, gene_id, transcript_id, seqname, strand, feature_type)
    WHERE feature_type = 'exon' AND b.end_pos > a.end_pos
    GROUP BY model, gene_id, transcript_id, seqname, strand, a.end_pos
    HAVING min(b.start_pos) > a.end_pos + 1
), sites AS (
    SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS sample_count
    FROM somatic_variants
    GROUP BY ALL
), placed AS (
    SELECT sites.*, model, gene_id,
           CASE
               WHEN feature_type = 'CDS' THEN 2
               WHEN feature_type = 'exon' THEN 3
               WHEN pos - start_pos < 2 OR end_pos - pos < 2 THEN 1
               ELSE 4
           END AS region
    FROM sites JOIN (SELECT * FROM models UNION ALL BY NAME SELECT * FROM gaps)
        ON chrom = seqname AND pos BETWEEN start_pos AND end_pos
)
SELECT chrom, pos, ref, alt, gene_id,
       coalesce(['splice_site', 'coding', 'exon', 'intron'][min(region) FILTER (model = 'old')],
                'outside') AS old_region,
       coalesce(['splice_site', 'coding', 'exon', 'intron'][min(region) FILTER (model = 'new')],
                'outside') AS new_region,
       sample_count
FROM placed
GROUP BY chrom, pos, ref, alt, gene_id, sample_count
