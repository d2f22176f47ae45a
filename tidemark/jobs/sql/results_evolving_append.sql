SELECT response_id, _list_idx, load_ts, _waters_id,
    record ->> 'labCode' AS lab_code,
    TRY_CAST(record ->> 'salinity' AS DOUBLE) AS salinity,
    TRY_CAST(record ->> 'analysedAt' AS TIMESTAMPTZ) AS analysed_at
FROM result_elements
