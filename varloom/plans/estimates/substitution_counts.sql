-- The counts that mutational_signatures explains, where they are not zero.
SELECT sample_id,
       if(r IN ('C', 'T'), r || '>' || a, translate(r || '>' || a, 'ACGT', 'TGCA')) AS substitution,
       count(DISTINCT (chrom, pos, ref, alt)) AS site_count
FROM (SELECT *, upper(ref) AS r, upper(alt) AS a FROM somatic_variants)
WHERE r <> a AND r IN ('A', 'C', 'G', 'T') AND a IN ('A', 'C', 'G', 'T')
GROUP BY ALL
