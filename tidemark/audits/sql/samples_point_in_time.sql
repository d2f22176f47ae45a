WITH versions AS (SELECT *, min(_valid_from) OVER (PARTITION BY _waters_id) AS first_from FROM raw_profiles)
SELECT DISTINCT ON (r._row_id)
    r._row_id, r._waters_id, taken_at,
    CASE WHEN _valid_from <= taken_at THEN 'valid' WHEN taken_at < first_from THEN 'earliest' ELSE 'none' END
        AS match_kind,
    v._row_id AS profile_row_id, _valid_from AS valid_from,
    bathing_water__name AS name, bathing_water__water_type_id AS water_type_id
FROM raw_results AS r
LEFT JOIN versions AS v ON v._waters_id = r._waters_id AND (
    (_valid_from <= taken_at AND taken_at < coalesce(_valid_to, 'infinity'))
    OR (taken_at < first_from AND _valid_from = first_from))
ORDER BY _valid_from DESC, v._row_id DESC
