WITH gaps AS (
    SELECT id, taken_at, is_bacteria_fail,
        epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER (PARTITION BY id ORDER BY taken_at) AS gap
    FROM fact_water_samples
)
SELECT id, min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at,
    count(*) AS n_samples, count(*) FILTER (is_bacteria_fail) AS n_fails
FROM (SELECT *, count(*) FILTER (gap > 720 * 3600000000) OVER (PARTITION BY id ORDER BY taken_at) AS spell FROM gaps)
GROUP BY id, spell
