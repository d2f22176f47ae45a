SELECT response_id, (position - 1)::INT AS _list_idx, load_ts, _waters_id, record
FROM checked_result_responses AS r,
    unnest(json_extract(if(good, body, NULL), '$.results[*]')) WITH ORDINALITY AS e(record, position)
