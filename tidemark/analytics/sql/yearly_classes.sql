SELECT DISTINCT ON (_waters_id, year) _waters_id AS id, year, quality_class_id
FROM raw_profiles JOIN raw_classifications ON _parent_id = _row_id
WHERE year IS NOT NULL AND quality_class_id <> 7
ORDER BY _valid_from DESC, _row_id DESC, _list_idx
