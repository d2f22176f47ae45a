WITH weeks AS (
    SELECT 'bloom' AS indicator, county, sample_year, sample_week,
        count(*) AS n_samples, count(*) FILTER (is_bloom) AS n_events
    FROM site_samples WHERE has_algae_data GROUP BY ALL
    UNION ALL
    SELECT 'bacteria', county, sample_year, sample_week, count(*), count(*) FILTER (is_bacteria_fail)
    FROM site_samples WHERE has_bacteria_data GROUP BY ALL
), based AS (
    SELECT w.*, coalesce(sum(b.n_samples), 0)::BIGINT AS base_samples,
        coalesce(sum(b.n_events), 0)::BIGINT AS base_events
    FROM weeks AS w LEFT JOIN weeks AS b ON b.indicator = w.indicator AND b.county = w.county
        AND b.sample_week = w.sample_week AND b.sample_year < w.sample_year
    WHERE w.county IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (p),
    n_samples * p AS expected_events,
    expected_events + 3 * sqrt(n_samples * p * (1 - p)) AS upper_limit,
    base_samples >= 20 AND n_events - upper_limit > 0.000001 AS is_anomaly
FROM (SELECT *, (base_events + 1) / (base_samples + 2) AS p FROM based)
