WITH levels AS (
    SELECT id, sample_year AS year, quantile_cont(ecoli_count, 0.5) AS level
    FROM fact_water_samples WHERE ecoli_count >= 0 GROUP BY ALL
)
SELECT a.id, (count(DISTINCT a.year) + 1)::INT AS n_years, min(a.year) AS first_year, max(b.year) AS last_year,
    median((b.level - a.level) / (b.year - a.year)) AS slope_per_year,
    sum(sign(b.level - a.level))::BIGINT AS trend_score
FROM levels AS a JOIN levels AS b ON a.id = b.id AND a.year < b.year
GROUP BY a.id HAVING n_years >= 5
