WITH delivered AS (
    SELECT DISTINCT sample_id, (chrom, pos, ref, alt) AS site
    FROM vcf_variants
    WHERE chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL
), stored AS (
    SELECT DISTINCT sample_id, (chrom, pos, ref, alt) AS site FROM somatic_variants
), sorted AS (
    SELECT sample_id, 'shared' AS kind FROM (FROM delivered INTERSECT FROM stored)
    UNION ALL SELECT sample_id, 'added' FROM (FROM delivered EXCEPT FROM stored)
    UNION ALL SELECT sample_id, 'dropped' FROM (FROM stored EXCEPT FROM delivered)
    UNION ALL SELECT sample_id, 'novel' FROM delivered ANTI JOIN stored USING (site)
)
SELECT sample_id,
       count(*) FILTER (kind = 'shared') AS shared_sites,
       count(*) FILTER (kind = 'added') AS added_sites,
       count(*) FILTER (kind = 'dropped') AS dropped_sites,
       count(*) FILTER (kind = 'novel') AS novel_sites
FROM (SELECT DISTINCT sample_id FROM vcf_files) LEFT JOIN sorted USING (sample_id)
GROUP BY sample_id
