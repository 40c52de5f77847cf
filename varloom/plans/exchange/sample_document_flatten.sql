SELECT document_id, gene, TRY_CAST(label[2:] AS INT) AS ordinal,
       nullif(nullif(sample_id, ''), '.') AS sample_id,
       nullif(nullif(node ->> '/ENSG', ''), '.') AS ensg,
       nullif(nullif(node ->> '/snvs/CHROM', ''), '.') AS chrom,
       TRY_CAST(regexp_extract(node ->> '/snvs/POS', '^[+-]?[0-9]+$') AS BIGINT) AS pos,
       nullif(nullif(node ->> '/snvs/REF', ''), '.') AS ref,
       nullif(nullif(node ->> '/snvs/ALT', ''), '.') AS alt,
       TRY_CAST(regexp_extract(node ->> '/snvs/CALLERS_COUNT', '^[+-]?[0-9]+$') AS INT)
           AS callers_count,
       nullif(nullif(node ->> '/snvs/ANN[*]/EFFECT', ''), '.') AS effect
FROM document_entries
