WITH final AS (
    SELECT * EXCLUDE (_row_id, _load_id) FROM raw_results
    UNION ALL SELECT * EXCLUDE (load_ts) FROM results_incremental_load
), contents AS (
    SELECT * EXCLUDE (load_ts), min(load_ts) AS first_load_ts, bool_or(load_ts IS NULL) AS kept
    FROM (SELECT * FROM final UNION ALL BY NAME SELECT * EXCLUDE (response_id, _list_idx) FROM typed_results)
    GROUP BY ALL
)
SELECT * EXCLUDE (kept), CASE
    WHEN taken_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'before_start'
    WHEN EXISTS (SELECT 1 FROM final WHERE _waters_id = c._waters_id AND taken_at = c.taken_at) THEN 'correction'
    ELSE 'late' END AS reason
FROM contents AS c
WHERE NOT kept AND taken_at IS NOT NULL
