WITH stored_bounds AS (SELECT * FROM season_bounds), newer_fact AS (SELECT * FROM refreshed_fact),
newer_sites AS (SELECT * FROM refreshed_dimension)
SELECT panel, region, water_type, week, n_locations, n_samples, n_events, rate_pct, rate_week_pct, warning_rate_pct,
    confidence, id, name, municipality, county, latitude, longitude
FROM (
    WITH season_bounds AS (SELECT * FROM stored_bounds), fact_water_samples AS (SELECT * FROM newer_fact)
    SELECT 'bloom_risk_cells' AS panel, *,
        n_blooms AS n_events, bloom_rate_pct AS rate_pct, bloom_rate_week_pct AS rate_week_pct
    FROM bloom_risk_cells
    UNION ALL BY NAME SELECT 'bacteria_risk_cells' AS panel, *,
        n_fails AS n_events, fail_rate_pct AS rate_pct, fail_rate_week_pct AS rate_week_pct
    FROM bacteria_risk_cells
    UNION ALL BY NAME (
        WITH placed_sites AS (SELECT * FROM newer_sites), figures AS (SELECT * FROM season_kpis)
        SELECT 'kpi_total' AS panel, total_locations AS n_locations, total_samples AS n_samples FROM figures
        UNION ALL BY NAME SELECT 'kpi_bloom' AS panel,
            algae_samples AS n_samples, bloom_events AS n_events, bloom_rate_pct AS rate_pct FROM figures
        UNION ALL BY NAME SELECT 'kpi_bacteria' AS panel,
            bacteria_samples AS n_samples, bacteria_fails AS n_events, bacteria_fail_rate_pct AS rate_pct FROM figures
        UNION ALL BY NAME SELECT 'site_map_points' AS panel, * FROM site_map_points
        UNION ALL BY NAME SELECT 'site_map_center' AS panel, * FROM site_map_center))
