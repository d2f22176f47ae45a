WITH remaining AS (
    SELECT * REPLACE (if(_valid_to > '2024-07-28 03:00:00+00', NULL, _valid_to) AS _valid_to)
    FROM raw_profiles WHERE _valid_from <= '2024-07-28 03:00:00+00'
),
versions AS (SELECT _waters_id AS id, count(*) AS n FROM remaining GROUP BY ALL),
samples AS (
    SELECT _waters_id AS id, count(*) AS n, max(taken_at) AS last_taken_at
    FROM raw_results WHERE _load_id <= '20240728T030000Z' GROUP BY ALL
),
sites AS (
    WITH raw_profiles AS (SELECT * FROM remaining)
    SELECT id, count(*) AS n, max(_row_id) AS profile_row_id, max(classification_year) AS classification_year
    FROM dim_bathing_waters GROUP BY ALL
)
SELECT id, coalesce(versions.n, 0) AS n_versions, coalesce(sites.n, 0) AS n_current, coalesce(samples.n, 0) AS n_samples,
    profile_row_id, classification_year, last_taken_at
FROM versions FULL JOIN samples USING (id) LEFT JOIN sites USING (id)
