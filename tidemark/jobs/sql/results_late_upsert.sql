WITH stored AS (
    SELECT DISTINCT ON (_waters_id, taken_at) * EXCLUDE (_row_id, _load_id)
    FROM raw_results ORDER BY _load_id DESC, _row_id DESC
), incoming AS (
    SELECT DISTINCT ON (_waters_id, taken_at) * EXCLUDE (response_id, _list_idx, load_ts)
    FROM typed_results WHERE taken_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
    ORDER BY load_ts DESC, response_id DESC, _list_idx DESC
), changes AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored)
SELECT *, 'inserted' AS action FROM changes ANTI JOIN stored USING (_waters_id, taken_at)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN stored USING (_waters_id, taken_at)
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (_waters_id, taken_at)
