SELECT response_id, (position - 1)::INT AS _list_idx, _waters_id,
    (entry ->> 'year')::BIGINT AS year, (entry ->> 'qualityClassId')::BIGINT AS quality_class_id
FROM checked_profile_responses AS r,
    unnest(json_extract(if(good, body, NULL), '$.lastFourClassifications[*]')) WITH ORDINALITY AS e(entry, position)
