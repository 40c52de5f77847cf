-- What approx_gene_site_counts estimates.
SELECT gene, count(DISTINCT variant_id) AS variant_count,
       count(DISTINCT (chrom, pos, ref, alt)) AS site_count,
       count(DISTINCT sample_id) AS sample_count
FROM annotations
WHERE gene IS NOT NULL
GROUP BY gene
