SELECT
    region, water_type,
    timezone('UTC', (sample_date - (isodow(sample_date)::INT - 1) - days_in)::TIMESTAMP) AS window_start,
    count(*) FILTER (has_algae_data) AS algae_samples,
    count(*) FILTER (is_bloom) AS bloom_events,
    100 * bloom_events / nullif(algae_samples, 0) AS bloom_rate_pct,
    count(*) FILTER (has_bacteria_data) AS bacteria_samples,
    count(*) FILTER (is_bacteria_fail) AS bacteria_fails,
    100 * bacteria_fails / nullif(bacteria_samples, 0) AS bacteria_fail_rate_pct
FROM (SELECT *, unnest([0, 7, 14]) AS days_in FROM site_samples)
WHERE (has_algae_data OR has_bacteria_data) AND region IS NOT NULL AND water_type IS NOT NULL
GROUP BY region, water_type, window_start
