WITH ends AS (
    SELECT seqname, start_pos AS site, if(strand = '-', 'acceptor', 'donor') AS side FROM introns
    UNION
    SELECT seqname, end_pos, if(strand = '-', 'donor', 'acceptor') FROM introns
), sites AS (
    SELECT seqname, site, if(count(*) = 2, 'both', min(side)) AS side
    FROM ends
    GROUP BY seqname, site
)
SELECT variant_id, site AS splice_pos, pos - site AS distance, side
FROM somatic_variants LEFT JOIN sites ON seqname = chrom
QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY abs(pos - site), site) = 1
