SELECT 'bacteria' AS mart, region, water_type, week, n_samples, n_fails AS n_events,
    fail_rate_pct AS rate_pct, fail_rate_week_pct AS rate_week_pct, n_locations, confidence
FROM mart_weekly_bacteria_metrics
UNION ALL
SELECT 'bloom', region, water_type, week, n_samples, n_blooms,
    bloom_rate_pct, bloom_rate_week_pct, n_locations, confidence
FROM mart_weekly_bloom_metrics
