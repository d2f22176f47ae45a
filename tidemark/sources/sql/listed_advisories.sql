SELECT
    load_ts, id, a.typeId AS type_id,
    CASE WHEN regexp_full_match(a.startsAt, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST(a.startsAt AS TIMESTAMPTZ) END AS starts_at,
    CASE WHEN regexp_full_match(a.endsAt, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST(a.endsAt AS TIMESTAMPTZ) END AS ends_at,
    a.description
FROM listing_records AS r, unnest(advisories) AS e(a)
WHERE id IS NOT NULL
