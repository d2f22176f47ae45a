SELECT * REPLACE (
    round(bloom_rate_pct * 10) / 10 AS bloom_rate_pct,
    round(bacteria_fail_rate_pct * 10) / 10 AS bacteria_fail_rate_pct)
FROM (
    SELECT count(DISTINCT id) AS total_locations, count(*) AS total_samples,
        count(*) FILTER (has_algae_data) AS algae_samples,
        count(*) FILTER (is_bloom) AS bloom_events,
        100 * bloom_events / nullif(algae_samples, 0) AS bloom_rate_pct,
        count(*) FILTER (has_bacteria_data) AS bacteria_samples,
        count(*) FILTER (is_bacteria_fail) AS bacteria_fails,
        100 * bacteria_fails / nullif(bacteria_samples, 0) AS bacteria_fail_rate_pct
    FROM site_samples WHERE sample_year = 2025)
