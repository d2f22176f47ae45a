SELECT
    water_type, cyanobacteria_risk,
    CASE WHEN water_temp BETWEEN -2 AND 40 THEN (2 * floor(water_temp / 2))::INT END AS temp_band,
    count(*) AS n_samples, count(*) FILTER (is_bloom) AS n_blooms, count(DISTINCT id) AS n_locations,
    100 * n_blooms / n_samples AS bloom_rate_pct,
    CASE WHEN n_locations < 20 THEN 'low' WHEN n_locations < 50 THEN 'medium' ELSE 'high' END AS confidence
FROM site_samples WHERE has_algae_data
GROUP BY water_type, cyanobacteria_risk, temp_band
