WITH stored_bounds AS (SELECT * FROM season_bounds), newer_fact AS (SELECT * FROM refreshed_fact),
appended AS (SELECT * EXCLUDE (load_ts), load_ts AS _load_id, NULL AS _row_id FROM results_incremental_load),
touched AS (
    SELECT mart, nuts2_name AS region, water_type_status_code AS water_type, sample_week AS week,
        max(f._load_id) AS last_load_ts
    FROM (WITH raw_results AS (SELECT * FROM appended) SELECT * FROM fact_water_samples) AS f
    JOIN placed_sites USING (id)
    JOIN (VALUES ('bacteria'), ('bloom')) AS m(mart) ON if(mart = 'bloom', has_algae_data, has_bacteria_data)
    GROUP BY ALL
)
SELECT * FROM (
    WITH season_bounds AS (SELECT * FROM stored_bounds), fact_water_samples AS (SELECT * FROM newer_fact)
    SELECT * FROM stacked_marts
    LEFT JOIN (
        SELECT 'bacteria' AS mart, region, water_type, week, n_warnings, warning_rate_pct, warning_rate_week_pct
        FROM mart_weekly_bacteria_metrics) USING (mart, region, water_type, week))
LEFT JOIN touched USING (mart, region, water_type, week)
