SELECT
    level, area, sample_year, count(*) AS n_samples, count(DISTINCT id) AS n_locations,
    count(*) FILTER (has_algae_data) AS algae_samples,
    count(*) FILTER (is_bloom) AS bloom_events,
    100 * bloom_events / nullif(algae_samples, 0) AS bloom_rate_pct,
    count(*) FILTER (has_bacteria_data) AS bacteria_samples,
    count(*) FILTER (is_bacteria_fail) AS bacteria_fails,
    100 * bacteria_fails / nullif(bacteria_samples, 0) AS bacteria_fail_rate_pct
FROM (SELECT *, NULL::VARCHAR AS total FROM site_samples)
    UNPIVOT INCLUDE NULLS (area FOR level IN (municipality, county, land, nuts2_name, nuts1_name, total))
GROUP BY level, area, sample_year
