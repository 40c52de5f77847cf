SELECT sample_id, gene, ordinal, ensg, snv.chrom, snv.pos, snv.ref, snv.alt, snv.callers_count,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END
           AS action,
       update_id
FROM updated_entries
