-- Old and new versions with their whole content. New ones have no lineage ids, whose values are not fixed.
WITH stored AS (
    SELECT _row_id, _load_id, _valid_from, _valid_to, struct_pack(
        _waters_id, bathing_water__name, bathing_water__water_type_id, bathing_water__eu_type,
        bathing_water__municipality__name, bathing_water__sampling_point_position__longitude,
        bathing_water__sampling_point_position__latitude, algae, cyano,
        entries := coalesce((
            SELECT list({year: year, qualityClassId: quality_class_id} ORDER BY _list_idx)
            FROM raw_classifications WHERE _parent_id = _row_id), [])) AS content
    FROM raw_profiles
),
snapshots AS (SELECT DISTINCT content, load_ts FROM profile_records),
answers AS (SELECT _waters_id, load_ts, bool_or(good) AS answered FROM checked_profile_responses GROUP BY ALL),
open_at_start AS (SELECT DISTINCT content FROM stored WHERE _valid_to IS NULL),
steps AS (
    SELECT c.content, l.load_ts, s.load_ts IS NOT NULL AS shown
    FROM (SELECT content FROM snapshots UNION SELECT content FROM open_at_start) AS c
    JOIN (SELECT DISTINCT load_ts FROM answers) AS l ON true
    LEFT JOIN snapshots AS s ON s.content IS NOT DISTINCT FROM c.content AND s.load_ts = l.load_ts
    LEFT JOIN answers AS a ON a._waters_id = c.content._waters_id AND a.load_ts = l.load_ts
    WHERE answered IS NOT FALSE
    UNION ALL SELECT content, TIMESTAMPTZ '-infinity', true FROM open_at_start
),
spans AS (
    SELECT *, lag(shown, 1, false) OVER in_order AS was_open,
        min(load_ts) FILTER (NOT shown) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closes
    FROM steps WINDOW in_order AS (PARTITION BY content ORDER BY load_ts)
)
SELECT stored.* REPLACE (coalesce(_valid_to, closes) AS _valid_to)
FROM stored LEFT JOIN spans ON spans.content IS NOT DISTINCT FROM stored.content AND load_ts = '-infinity'
UNION ALL
SELECT NULL, NULL, load_ts, closes, content FROM spans WHERE shown AND NOT was_open AND isfinite(load_ts)
