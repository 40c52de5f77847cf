WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY gene_id, transcript_id, seqname, strand) AS no FROM exons
), links AS (
    SELECT DISTINCT a.no AS a, b.no AS b
    FROM numbered a JOIN numbered b USING (seqname, strand)
    WHERE a.start_pos <= b.end_pos AND b.start_pos <= a.end_pos
), reachable(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT t.gene_id, t.transcript_id, t.seqname, t.strand,
       min(o.start_pos) AS locus_start, max(o.end_pos) AS locus_end,
       count(DISTINCT o.no) AS transcript_count, count(DISTINCT o.gene_id) AS gene_count
FROM (SELECT DISTINCT * EXCLUDE (start_pos, end_pos) FROM numbered) t
JOIN reachable r ON r.a = t.no
JOIN numbered o ON o.no = r.b
GROUP BY ALL
