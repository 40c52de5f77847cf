-- The by-sample store once every entry's latest update with a variant is applied.
SELECT *, count(*) FILTER (update_id IS NULL) OVER same_entry > 0 AS was_stored
FROM (
    SELECT * FROM sample_records
    UNION ALL BY NAME
    SELECT * FROM record_updates WHERE snv IS NOT NULL
)
WINDOW same_entry AS (PARTITION BY sample_id, gene, ordinal)
QUALIFY row_number() OVER (same_entry ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
