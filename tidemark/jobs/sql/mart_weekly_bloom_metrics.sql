SELECT
    region, water_type, week,
    round(100 * (n_blooms + lag(n_blooms, 1, 0) OVER series + lead(n_blooms, 1, 0) OVER series)
        / (n_samples + lag(n_samples, 1, 0) OVER series + lead(n_samples, 1, 0) OVER series) * 100) / 100
        AS bloom_rate_pct,
    n_samples, n_blooms,
    round(100 * n_blooms / n_samples * 100) / 100 AS bloom_rate_week_pct,
    n_locations,
    CASE WHEN n_locations < 20 THEN 'low' WHEN n_locations < 50 THEN 'medium' ELSE 'high' END AS confidence
FROM (
    SELECT region, water_type, sample_week AS week, count(*) AS n_samples, count(DISTINCT id) AS n_locations,
        count(*) FILTER (is_bloom) AS n_blooms
    FROM season_samples WHERE has_algae_data GROUP BY ALL)
WINDOW series AS (PARTITION BY region, water_type ORDER BY week)
