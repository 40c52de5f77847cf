WITH alleles AS (
    SELECT variant_id, regexp_replace(chrom, '^chr', '') AS chrom, pos, ref,
           unnest(string_split(alt, ',')) AS alt,
           generate_subscripts(string_split(alt, ','), 1)::INT AS allele_no
    FROM somatic_variants
), raised AS (
    SELECT * EXCLUDE (ref, alt),
           translate(ref, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS r,
           translate(alt, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM alleles
), trimmed AS (
    SELECT *,
           regexp_full_match(r, '[ACGTN]+') AND regexp_full_match(a, '[ACGTN]+')
               AND r <> a AS plain,
           if(plain, least(length(r), length(a)), 1) AS shortest,
           list_max([n FOR n IN range(shortest) IF right(r, n) = right(a, n)]) AS tail,
           list_max([m FOR m IN range(shortest - tail) IF left(r, m) = left(a, m)]) AS head
    FROM raised
)
SELECT variant_id, allele_no, chrom, pos + head AS pos,
       r[head + 1:length(r) - tail] AS ref,
       a[head + 1:length(a) - tail] AS alt,
       CASE
           WHEN NOT plain THEN 'other'
           WHEN length(ref) = 1 AND length(alt) = 1 THEN 'snv'
           WHEN length(ref) = length(alt) THEN 'mnv'
           WHEN length(ref) < length(alt) THEN 'insertion'
           ELSE 'deletion'
       END AS variant_type
FROM trimmed
