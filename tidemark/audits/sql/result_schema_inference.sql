WITH fields AS (
    SELECT load_ts, field, json_type(record -> field) AS kind, record ->> field AS text
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM result_elements)
), typed AS (
    SELECT load_ts, field, CASE
        WHEN kind = 'BOOLEAN' THEN 'boolean'
        WHEN kind IN ('OBJECT', 'ARRAY') THEN 'json'
        WHEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN kind <> 'VARCHAR' THEN 'double'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM fields WHERE kind <> 'NULL'
)
SELECT field, inferred_type, count(*) AS n_values, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
    count(*) OVER (PARTITION BY field) > 1 AS mixed
FROM typed GROUP BY field, inferred_type
