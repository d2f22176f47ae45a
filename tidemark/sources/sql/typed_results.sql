-- The result records without their lineage ids, whose values are not fixed.
SELECT
    response_id, _list_idx, load_ts, _waters_id,
    CASE WHEN regexp_full_match(record ->> 'takenAt', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST(record ->> 'takenAt' AS TIMESTAMPTZ) END AS taken_at,
    (record ->> 'algalId')::BIGINT AS algal_id,
    (record ->> 'escherichiaColiAssessId')::BIGINT AS escherichia_coli_assess_id,
    (record ->> 'escherichiaColiCount')::BIGINT AS escherichia_coli_count,
    record ->> 'escherichiaColiPrefix' AS escherichia_coli_prefix,
    (record ->> 'intestinalEnterococciAssessId')::BIGINT AS intestinal_enterococci_assess_id,
    (record ->> 'intestinalEnterococciCount')::BIGINT AS intestinal_enterococci_count,
    record ->> 'intestinalEnterococciPrefix' AS intestinal_enterococci_prefix,
    record ->> 'waterTemp' AS water_temp
FROM result_elements
