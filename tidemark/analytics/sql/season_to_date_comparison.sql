WITH years AS (
    SELECT region, sample_year,
        count(*) FILTER (has_algae_data) AS algae_samples,
        count(*) FILTER (is_bloom) AS bloom_events,
        100 * bloom_events / nullif(algae_samples, 0) AS bloom_rate_pct,
        count(*) FILTER (has_bacteria_data) AS bacteria_samples,
        count(*) FILTER (is_bacteria_fail) AS bacteria_fails,
        100 * bacteria_fails / nullif(bacteria_samples, 0) AS bacteria_fail_rate_pct
    FROM site_samples WHERE sample_year <= 2025 AND sample_date <= make_date(sample_year, 7, 13)
    GROUP BY region, sample_year
)
SELECT y.*, p.bloom_rate_pct AS previous_bloom_rate_pct, p.bacteria_fail_rate_pct AS previous_bacteria_fail_rate_pct
FROM years AS y LEFT JOIN years AS p ON p.region IS NOT DISTINCT FROM y.region AND p.sample_year = y.sample_year - 1
