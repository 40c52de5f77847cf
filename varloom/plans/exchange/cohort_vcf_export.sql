SELECT row_number() OVER (ORDER BY chrom, pos, ref, alt) AS record_no,
       concat_ws(chr(9), chrom, pos, coalesce(min(id), '.'), ref, alt, '.', 'PASS',
                 'NS=' || count(DISTINCT sample_id)) AS line
FROM somatic_variants
WHERE callers_count >= 2
GROUP BY chrom, pos, ref, alt
