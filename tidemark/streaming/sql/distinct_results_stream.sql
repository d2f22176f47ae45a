SELECT DISTINCT * EXCLUDE (response_id, _list_idx, load_ts)
FROM typed_results WHERE taken_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
