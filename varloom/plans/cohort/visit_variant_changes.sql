WITH visits AS (
    SELECT patient_id, visit,
           coalesce(list(DISTINCT (chrom, pos, ref, alt)) FILTER (callers_count >= 2), []) AS sites
    FROM tumor_samples LEFT JOIN somatic_variants USING (sample_id)
    WHERE patient_id IS NOT NULL AND visit IS NOT NULL
    GROUP BY patient_id, visit
), history AS (
    SELECT *, lag(visit) OVER turn AS previous_visit, lag(sites) OVER turn AS previous,
           flatten(list(sites) OVER (turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS seen
    FROM visits
    WINDOW turn AS (PARTITION BY patient_id ORDER BY visit)
)
SELECT patient_id, visit, previous_visit,
       len(list_intersect(sites, previous)) AS kept_sites,
       len(sites) - kept_sites AS gained_sites,
       len(previous) - kept_sites AS lost_sites,
       len(sites) - len(list_intersect(sites, seen)) AS first_seen_sites
FROM history
WHERE previous_visit IS NOT NULL
