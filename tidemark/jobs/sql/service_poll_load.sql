-- The poll is one more load of each resource, at a time after all others.
WITH polled AS MATERIALIZED (
    SELECT -row_number() OVER () - (1::BIGINT << 62) AS response_id, TIMESTAMPTZ '2999-01-01 00:00:00+00' AS load_ts, *,
        CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_good
    FROM site_fanout_fetch
),
all_profiles AS (SELECT * FROM profile_responses UNION ALL BY NAME SELECT * FROM polled WHERE resource = 'profiles'),
all_results AS (SELECT * FROM result_responses UNION ALL BY NAME SELECT * FROM polled WHERE resource = 'results'),
asked AS (
    SELECT _waters_id, bool_or(is_good) FILTER (resource = 'profiles') AS profile_good,
        bool_or(is_good) FILTER (resource = 'results') AS results_good
    FROM polled GROUP BY ALL
),
versions AS (
    WITH profile_responses AS (SELECT * FROM all_profiles)
    SELECT _waters_id, count(*) FILTER (year(_valid_from) = 2999) AS opened, count(_valid_to) AS closed
    FROM profiles_history_load WHERE coalesce(year(_valid_to), 2999) = 2999 GROUP BY ALL
),
samples AS (
    WITH result_responses AS (SELECT * FROM all_results)
    SELECT _waters_id, count(*) FILTER (year(load_ts) = 2999) AS appended, count(*) AS n, max(taken_at) AS last_taken_at
    FROM (SELECT * FROM raw_results UNION ALL BY NAME SELECT * FROM results_incremental_load) GROUP BY ALL
)
SELECT _waters_id, profile_good, results_good, coalesce(opened, 0) AS n_opened, coalesce(closed, 0) AS n_closed,
    coalesce(appended, 0) AS n_appended, coalesce(n, 0) AS n_results, last_taken_at
FROM asked FULL JOIN versions USING (_waters_id) LEFT JOIN samples USING (_waters_id)
