WITH spans AS (
    SELECT gene_id, seqname, min(start_pos) AS lo, max(end_pos) AS hi FROM exons GROUP BY ALL
)
SELECT seqname, a.gene_id AS gene_a, b.gene_id AS gene_b,
       least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS span_bases,
       (SELECT sum(greatest(
            least(x.end_pos, y.end_pos) - greatest(x.start_pos, y.start_pos) + 1, 0))
        FROM footprints x JOIN footprints y USING (seqname)
        WHERE x.seqname = a.seqname AND x.gene_id = a.gene_id AND y.gene_id = b.gene_id
       )::BIGINT AS exon_bases
FROM spans a JOIN spans b USING (seqname)
WHERE a.gene_id < b.gene_id AND a.lo <= b.hi AND b.lo <= a.hi
