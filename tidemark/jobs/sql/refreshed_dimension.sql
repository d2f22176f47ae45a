-- The dimension after the profile loads. New versions get stand-in row ids and no load id.
WITH merged AS (
    SELECT * REPLACE (coalesce(_row_id, md5(to_json(content))) AS _row_id) FROM merged_profile_versions
)
SELECT * FROM (
    WITH raw_profiles AS (SELECT _row_id, _load_id, _valid_to, content.* FROM merged),
    raw_classifications AS (
        SELECT _row_id AS _parent_id, _list_idx, entry.year, entry.qualityClassId AS quality_class_id
        FROM merged, unnest(content.entries) WITH ORDINALITY AS e(entry, _list_idx)
    )
    SELECT * FROM dim_bathing_waters)
