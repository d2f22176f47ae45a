-- The content of each good profile response as one comparable value.
SELECT load_ts, {
    _waters_id: _waters_id,
    bathing_water__name: doc ->> '$.bathingWater.name',
    bathing_water__water_type_id: (doc ->> '$.bathingWater.waterTypeId')::BIGINT,
    bathing_water__eu_type: (doc ->> '$.bathingWater.euType')::BOOLEAN,
    bathing_water__municipality__name: doc ->> '$.bathingWater.municipality.name',
    bathing_water__sampling_point_position__longitude: doc ->> '$.bathingWater.samplingPointPosition.longitude',
    bathing_water__sampling_point_position__latitude: doc ->> '$.bathingWater.samplingPointPosition.latitude',
    algae: (doc ->> 'algae')::BOOLEAN,
    cyano: (doc ->> 'cyano')::BOOLEAN,
    entries: coalesce(
        json_transform(doc -> 'lastFourClassifications', '[{"year": "BIGINT", "qualityClassId": "BIGINT"}]'), [])
} AS content
FROM (SELECT *, if(good, body, NULL) AS doc FROM checked_profile_responses)
WHERE good
