WITH answers AS (
    SELECT 'profiles' AS resource, load_ts, _waters_id AS id, good FROM checked_profile_responses
    UNION ALL SELECT 'results', load_ts, _waters_id, good FROM checked_result_responses
    UNION ALL SELECT 'forecasts', load_ts, _waters_id, good FROM checked_forecast_responses
), expected AS (
    SELECT DISTINCT resource, load_ts, id, true AS listed
    FROM listing_records JOIN (SELECT DISTINCT resource, load_ts FROM answers) USING (load_ts) WHERE id IS NOT NULL
)
SELECT
    resource, load_ts,
    count(listed) AS n_listed,
    count(listed) FILTER (good) AS n_good,
    count(listed) FILTER (NOT good) AS n_failed,
    count(listed) FILTER (good IS NULL) AS n_missing,
    count(*) - count(listed) AS n_unlisted,
    n_listed > 0 AND n_listed = n_good AS complete
FROM expected
FULL JOIN (SELECT resource, load_ts, id, bool_or(good) AS good FROM answers GROUP BY ALL) USING (resource, load_ts, id)
GROUP BY resource, load_ts
