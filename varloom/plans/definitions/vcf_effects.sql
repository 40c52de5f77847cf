-- One row per annotation, or one with effect_no 0 for a record without any.
SELECT file_path, line_no, coalesce(effect_no, 0) AS effect_no, sample_id, chrom, pos,
       part[1] AS allele,
       part[2] AS effect,
       part[3] AS impact,
       part[4] AS gene,
       part[5] AS geneid,
       part[6] AS feature,
       part[7] AS featureid,
       part[8] AS biotype,
       TRY_CAST(regexp_extract(part[9], '^[+-]?[0-9]+$') AS INT) AS rank,
       part[10] AS hgvs_c,
       part[11] AS hgvs_p,
       TRY_CAST(regexp_extract(part[12], '^[+-]?[0-9]+$') AS INT) AS cdna_pos,
       TRY_CAST(regexp_extract(part[13], '^[+-]?[0-9]+$') AS INT) AS cdna_len,
       TRY_CAST(regexp_extract(part[14], '^[+-]?[0-9]+$') AS INT) AS cds_pos,
       TRY_CAST(regexp_extract(part[15], '^[+-]?[0-9]+$') AS INT) AS cds_len,
       TRY_CAST(regexp_extract(part[16], '^[+-]?[0-9]+$') AS INT) AS aa_pos,
       TRY_CAST(regexp_extract(part[17], '^[+-]?[0-9]+$') AS INT) AS aa_len,
       TRY_CAST(regexp_extract(part[18], '^[+-]?[0-9]+$') AS INT) AS distance,
       part[19] AS errors
FROM vcf_variants LEFT JOIN vcf_annotation_texts USING (file_path, line_no)
