SELECT make_timestamp(epoch_us(imported_at))::DATE AS import_day, count(*) AS variant_count,
       count(DISTINCT sample_id) AS sample_count,
       count(*) FILTER (callers_count >= 2) AS consensus_count,
       count(*) FILTER (callers_count IS NULL) AS uncounted_count,
       count(*) FILTER (ann IS NULL OR len(ann) = 0) AS unannotated_count
FROM somatic_variants
GROUP BY 1
