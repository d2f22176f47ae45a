WITH loads AS (
    SELECT _load_id, count(*) AS n_rows, count(DISTINCT _waters_id) AS n_sites,
        min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at
    FROM raw_results GROUP BY ALL
), marked AS (
    SELECT *, (SELECT max(last_taken_at) FROM loads WHERE _load_id < l._load_id) AS mark_before FROM loads AS l
)
SELECT *,
    (SELECT count(*) FROM raw_results WHERE _load_id = m._load_id AND taken_at < mark_before) AS n_behind_mark,
    (SELECT sum(n_rows) FROM loads WHERE _load_id <= m._load_id)::BIGINT AS total_rows
FROM marked AS m
