SELECT
    _waters_id, load_ts,
    CASE WHEN regexp_full_match(record ->> 'validAt', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST(record ->> 'validAt' AS TIMESTAMPTZ) END AS valid_at,
    record ->> 'waterTemp' AS water_temp,
    (record ->> 'windSpeed')::DOUBLE AS wind_speed
FROM checked_forecast_responses AS r, unnest(json_extract(if(good, body, NULL), '$.forecasts[*]')) AS e(record)
