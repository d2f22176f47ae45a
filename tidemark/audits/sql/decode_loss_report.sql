WITH codes(table_name, column_name, code, lowest, highest) AS (
    SELECT 'raw_results', 'algal_id', algal_id, 3, 5 FROM raw_results
    UNION ALL SELECT 'raw_results', 'escherichia_coli_assess_id', escherichia_coli_assess_id, 0, 3 FROM raw_results
    UNION ALL SELECT 'raw_results', 'intestinal_enterococci_assess_id', intestinal_enterococci_assess_id, 0, 3
    FROM raw_results
    UNION ALL SELECT 'raw_profiles', 'bathing_water__water_type_id', bathing_water__water_type_id, 1, 4
    FROM raw_profiles
    UNION ALL SELECT 'raw_classifications', 'quality_class_id', quality_class_id, 0, 7 FROM raw_classifications
), numbers(table_name, column_name, text) AS (
    SELECT 'raw_results', 'water_temp', water_temp FROM raw_results
    UNION ALL SELECT 'raw_profiles', name, value FROM (UNPIVOT raw_profiles ON COLUMNS('.*_position__.*'))
), lost(table_name, column_name, raw_value) AS (
    SELECT table_name, column_name, code::VARCHAR FROM codes WHERE code NOT BETWEEN lowest AND highest
    UNION ALL SELECT * FROM numbers WHERE text IS NOT NULL AND (
        TRY_CAST(text AS DOUBLE) IS NULL
        OR NOT regexp_full_match(text, '(?i)\s*([+-]?([\d.]+(e[+-]?\d+)?|infinity)|nan)\s*'))
)
SELECT *, count(*) AS n_rows FROM lost GROUP BY ALL
