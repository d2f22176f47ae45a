WITH open_profiles AS (SELECT * FROM raw_profiles WHERE _valid_to IS NULL),
rules(table_name, kind, column_names, rows_checked, violating_rows) AS (
    SELECT 'municipality_aliases', 'primary_key', 'source_name', count(*), count(*) FILTER (bad)
    FROM (SELECT source_name IS NULL OR count(*) OVER (PARTITION BY source_name) > 1 AS bad FROM municipality_aliases)
    UNION ALL SELECT 'municipality_aliases', 'not_null', 'canonical_name', count(*), count(*) - count(canonical_name)
    FROM municipality_aliases
    UNION ALL SELECT 'raw_profiles', 'primary_key', '_waters_id', count(*), count(*) FILTER (bad)
    FROM (SELECT _waters_id IS NULL OR count(*) OVER (PARTITION BY _waters_id) > 1 AS bad FROM open_profiles)
    UNION ALL SELECT 'raw_profiles', 'not_null', 'bathing_water__name', count(*), count(*) - count(bathing_water__name)
    FROM open_profiles
    UNION ALL SELECT 'raw_classifications', 'primary_key', '_parent_id,year', count(*), count(*) FILTER (bad)
    FROM (SELECT _parent_id IS NULL OR year IS NULL OR count(*) OVER (PARTITION BY _parent_id, year) > 1 AS bad
          FROM raw_classifications)
    UNION ALL SELECT 'raw_classifications', 'not_null', 'quality_class_id', count(*), count(*) - count(quality_class_id)
    FROM raw_classifications
    UNION ALL SELECT 'raw_results', 'primary_key', '_row_id', count(*), count(*) FILTER (bad)
    FROM (SELECT _row_id IS NULL OR count(*) OVER (PARTITION BY _row_id) > 1 AS bad FROM raw_results)
    UNION ALL SELECT 'raw_results', 'unique', '_waters_id,taken_at', count(*), count(*) FILTER (bad)
    FROM (SELECT _waters_id IS NOT NULL AND taken_at IS NOT NULL
              AND count(*) OVER (PARTITION BY _waters_id, taken_at) > 1 AS bad FROM raw_results)
)
SELECT *, violating_rows = 0 AS passed FROM rules
