SELECT
    region, water_type, week,
    round(100 * (n_fails + lag(n_fails, 1, 0) OVER series + lead(n_fails, 1, 0) OVER series)
        / (n_samples + lag(n_samples, 1, 0) OVER series + lead(n_samples, 1, 0) OVER series) * 100) / 100
        AS fail_rate_pct,
    round(100 * (n_warnings + lag(n_warnings, 1, 0) OVER series + lead(n_warnings, 1, 0) OVER series)
        / (n_samples + lag(n_samples, 1, 0) OVER series + lead(n_samples, 1, 0) OVER series) * 100) / 100
        AS warning_rate_pct,
    n_samples, n_fails, n_warnings,
    round(100 * n_fails / n_samples * 100) / 100 AS fail_rate_week_pct,
    round(100 * n_warnings / n_samples * 100) / 100 AS warning_rate_week_pct,
    n_locations,
    CASE WHEN n_locations < 20 THEN 'low' WHEN n_locations < 50 THEN 'medium' ELSE 'high' END AS confidence
FROM (
    SELECT region, water_type, sample_week AS week, count(*) AS n_samples, count(DISTINCT id) AS n_locations,
        count(*) FILTER (is_bacteria_fail) AS n_fails, count(*) FILTER (is_bacteria_warning) AS n_warnings
    FROM season_samples WHERE has_bacteria_data GROUP BY ALL)
WINDOW series AS (PARTITION BY region, water_type ORDER BY week)
