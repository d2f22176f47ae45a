WITH versions AS (
    SELECT _waters_id, _row_id, _valid_from AS changed_at, COLUMNS('^(bathing_water__.*|algae|cyano)$')::VARCHAR, (
        SELECT string_agg(concat(year, ':', quality_class_id), ',' ORDER BY _list_idx)
        FROM raw_classifications WHERE _parent_id = _row_id) AS classifications
    FROM raw_profiles
)
SELECT _waters_id, _row_id, changed_at, field, lag(new_value) OVER successive AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (_waters_id, _row_id, changed_at))))
WINDOW successive AS (PARTITION BY _waters_id, field ORDER BY changed_at, _row_id)
QUALIFY row_number() OVER successive > 1 AND old_value IS DISTINCT FROM new_value
