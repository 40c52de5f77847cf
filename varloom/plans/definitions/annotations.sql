-- One row per stored annotation, with what its effect terms say.
SELECT variant_id, sample_id, chrom, pos, ref, alt, callers_count, a.*,
       regexp_matches(a.effect, '(^|&)splice_') AS is_splice,
       list_contains(string_split(a.effect, '&'), 'synonymous_variant') AS is_synonymous
FROM (SELECT * EXCLUDE (ann), unnest(ann) AS a FROM somatic_variants)
