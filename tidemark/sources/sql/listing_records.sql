SELECT
    response_id, (position - 1)::INT AS _list_idx, load_ts,
    nullif(record ->> '$.bathingWater.id', '') AS id,
    record ->> '$.bathingWater.name' AS name,
    coalesce(json_transform(
        record -> 'advisories',
        '[{"typeId": "BIGINT", "startsAt": "VARCHAR", "endsAt": "VARCHAR", "description": "VARCHAR"}]'
    ), []) AS advisories,
    CASE WHEN (record ->> 'bathingWater') IS NULL THEN 'no_object'
         WHEN (record ->> '$.bathingWater.id') IS NULL THEN 'no_id'
         WHEN (record ->> '$.bathingWater.id') = '' THEN 'empty_id' END AS problem
FROM checked_listing_responses AS r,
    unnest(json_extract(if(good, body, NULL), '$.waters[*]')) WITH ORDINALITY AS e(record, position)
