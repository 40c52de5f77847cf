-- A fraction is carried as its smoothed alternate and other reads, so that neither it nor its
-- complement loses digits at great depth.
WITH RECURSIVE reads AS (
    SELECT sample_id, gen1_ad0::DOUBLE AS r, gen1_ad1::DOUBLE AS a
    FROM calls
    WHERE gen1_ad0 >= 0 AND gen1_ad1 >= 1
), fit(step, sample_id, call_count, minor_a, minor_r, main_a, main_r, main_weight) AS (
    SELECT 0, sample_id, count(*), 1::DOUBLE, 9::DOUBLE, 4::DOUBLE, 6::DOUBLE, 0.5::DOUBLE
    FROM reads
    GROUP BY sample_id
    UNION ALL
    SELECT step + 1, sample_id, count(*),
           1 + sum(in_minor * a), 1 + sum(in_minor * r), 1 + sum(in_main * a), 1 + sum(in_main * r),
           (1 + sum(in_main)) / (2 + count(*))
    FROM (
        -- ln(x / (x + y)) equals -2 * asinh(y / (2 * sqrt(x * (x + y)))), which stays precise.
        SELECT step, sample_id, a, r,
               ln(main_weight)
                   - 2 * a * asinh(main_r / (2 * sqrt(main_a * (main_a + main_r))))
                   - 2 * r * asinh(main_a / (2 * sqrt(main_r * (main_a + main_r)))) AS main,
               ln(1 - main_weight)
                   - 2 * a * asinh(minor_r / (2 * sqrt(minor_a * (minor_a + minor_r))))
                   - 2 * r * asinh(minor_a / (2 * sqrt(minor_r * (minor_a + minor_r)))) AS minor,
               1 / (1 + exp(least(minor - main, 700))) AS in_main,
               1 / (1 + exp(least(main - minor, 700))) AS in_minor
        FROM fit JOIN reads USING (sample_id)
        WHERE step < 10
    )
    GROUP BY step, sample_id
)
SELECT sample_id, call_count, minor_a / (minor_a + minor_r) AS minor_fraction,
       main_a / (main_a + main_r) AS main_fraction, main_weight
FROM fit
WHERE step = 10
