SELECT
    _waters_id AS id,
    bathing_water__name AS name,
    if(kind BETWEEN 1 AND 4, kind, NULL)::INT AS water_type_id,
    ['sea', 'river', 'lake', 'delta'][water_type_id] AS water_type_status_code,
    bathing_water__eu_type AS is_eu_designated,
    algae AS algae_bloom_risk,
    cyano AS cyanobacteria_risk,
    regexp_replace(bathing_water__municipality__name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS municipality_raw,
    CASE WHEN regexp_full_match(east, '(?i)\s*([+-]?([\d.]+(e[+-]?\d+)?|infinity)|nan)\s*')
        THEN TRY_CAST(east AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(north, '(?i)\s*([+-]?([\d.]+(e[+-]?\d+)?|infinity)|nan)\s*')
        THEN TRY_CAST(north AS DOUBLE) END AS latitude,
    _load_id,
    _row_id
FROM (
    SELECT *, bathing_water__water_type_id AS kind,
        bathing_water__sampling_point_position__longitude AS east,
        bathing_water__sampling_point_position__latitude AS north
    FROM raw_profiles)
WHERE _valid_to IS NULL
