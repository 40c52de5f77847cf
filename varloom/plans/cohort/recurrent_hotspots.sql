SELECT gene, featureid, aa_pos,
       count(DISTINCT patient_id) AS patient_count, count(DISTINCT sample_id) AS sample_count,
       first(hgvs_p ORDER BY carriers DESC, hgvs_p) FILTER (hgvs_p IS NOT NULL) AS top_change
FROM (
    SELECT *,
           count(DISTINCT sample_id) OVER (PARTITION BY gene, featureid, aa_pos, hgvs_p) AS carriers
    FROM annotations LEFT JOIN tumor_samples USING (sample_id)
    WHERE callers_count >= 2 AND impact IN ('HIGH', 'MODERATE')
      AND gene IS NOT NULL AND featureid IS NOT NULL AND aa_pos IS NOT NULL
)
GROUP BY gene, featureid, aa_pos
HAVING patient_count >= 2
