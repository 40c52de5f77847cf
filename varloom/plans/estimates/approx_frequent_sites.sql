SELECT chrom, pos, ref, alt, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM somatic_variants
GROUP BY chrom, pos, ref, alt
QUALIFY 2000 * row_estimate >= total_rows
