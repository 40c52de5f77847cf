-- The maximal runs of positions that each gene's exons cover.
SELECT gene_id, seqname, min(start_pos) AS start_pos, max(end_pos) AS end_pos
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY gene_id, seqname ORDER BY start_pos) AS run
    FROM (
        SELECT *,
               if(start_pos <= max(end_pos) OVER (
                   PARTITION BY gene_id, seqname ORDER BY start_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0, 1) AS opens
        FROM exons
    )
)
GROUP BY gene_id, seqname, run
