SELECT sample_id, count(*) AS call_count,
       count(*) FILTER (callers_count >= 2) / count(*) AS consensus_share,
       count(*) FILTER (in_1000g OR db OR nhlbi) / count(*) AS known_share,
       count(*) FILTER (change IN ('A>G', 'G>A', 'C>T', 'T>C')) / nullif(
           count(*) FILTER (change IN ('A>C', 'A>T', 'G>C', 'G>T', 'C>A', 'C>G', 'T>A', 'T>G')), 0
       ) AS titv_ratio,
       median(gen1_dp) AS median_depth,
       avg(gen1_ad1 / reads) FILTER (reads > 0) AS mean_fraction
FROM (
    SELECT *, upper(ref || '>' || alt) AS change, gen1_ad0::BIGINT + gen1_ad1 AS reads FROM calls
)
GROUP BY sample_id
