WITH filled AS (
    SELECT 'raw_results' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_results)
        ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'raw_profiles' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_profiles)
        ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'raw_classifications' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_classifications)
        ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'municipality_master' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM municipality_master)
        ON COLUMNS(* EXCLUDE row_count))
)
SELECT
    c.table_name, ordinal_position::INT AS ordinal, column_name,
    CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(c.data_type, ' ', 1)) END AS data_type,
    row_count, (count(*) OVER (PARTITION BY c.table_name))::INT AS column_count, row_count - value AS n_nulls
FROM filled JOIN information_schema.columns AS c ON c.table_name = filled.table_name AND column_name = filled.name
