WITH versions(stages, schema_name, table_name, row_count, total_samples, last_taken_at) AS (
    SELECT [1, 2, 3], 'core', 'ref_municipalities', count(*), NULL::BIGINT, NULL::TIMESTAMPTZ FROM municipality_master
    UNION ALL SELECT [1, 2, 3], 'core', 'ref_municipalities_aliases', count(*), NULL, NULL FROM municipality_aliases
    UNION ALL SELECT [1, 2, 3], 'core', 'ref_lookup_' || replace(lookup, 'assess', 'bacteria_assess') || '_id',
        count(*), NULL, NULL FROM code_lookups_refresh GROUP BY lookup
    UNION ALL SELECT [1, 2, 3], 'core', 'dim_bathing_waters', count(*), NULL, NULL FROM dim_bathing_waters
    UNION ALL SELECT [1, 2, 3], 'core', 'int_effective_season_bounds', count(*), coalesce(sum(n_samples), 0), NULL
        FROM season_bounds
    UNION ALL SELECT [1], 'core', 'fact_water_samples', count(*), NULL, max(taken_at) FROM fact_water_samples
    UNION ALL SELECT [2, 3], 'core', 'fact_water_samples', count(*), NULL, max(taken_at) FROM refreshed_fact
    UNION ALL SELECT stages, 'mart', 'mart_weekly_' || mart || '_metrics', count(week), coalesce(sum(n_samples), 0), NULL
        FROM (VALUES ([1, 2], 'bacteria'), ([1, 2], 'bloom'), ([3], 'bacteria'), ([3], 'bloom')) AS m(stages, mart)
        LEFT JOIN (SELECT [1, 2] AS stages, * FROM stacked_marts UNION ALL SELECT [3], * FROM mart_analytics_refresh)
            USING (stages, mart)
        GROUP BY stages, mart
)
SELECT unnest(stages) AS stage, schema_name, table_name, row_count, total_samples::BIGINT AS total_samples, last_taken_at
FROM versions
