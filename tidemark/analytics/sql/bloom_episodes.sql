WITH days AS (
    SELECT id, sample_year, sample_date, bool_or(is_bloom) AS bloom
    FROM fact_water_samples WHERE has_algae_data GROUP BY ALL
), runs AS (
    SELECT id, sample_year, min(sample_date) AS start_date, max(sample_date) AS end_date, count(*) AS n_bloom_days
    FROM (SELECT *, count(*) FILTER (NOT bloom) OVER (PARTITION BY id ORDER BY sample_date) AS run FROM days)
    WHERE bloom GROUP BY id, sample_year, run
)
SELECT id, start_date, end_date, n_bloom_days, (
    SELECT min(sample_date) FROM days WHERE id = runs.id AND sample_year = runs.sample_year AND sample_date > end_date
) AS cleared_date
FROM runs
