WITH answers AS (
    SELECT 'waters' AS resource, load_ts, status, body, good FROM checked_listing_responses
    UNION ALL SELECT 'profiles', load_ts, status, body, good FROM checked_profile_responses
    UNION ALL SELECT 'results', load_ts, status, body, good FROM checked_result_responses
    UNION ALL SELECT 'forecasts', load_ts, status, body, good FROM checked_forecast_responses
)
SELECT resource, load_ts,
    CASE WHEN good THEN 'good' WHEN status IS NULL THEN 'timeout' WHEN status = 200 THEN 'unreadable_body'
         ELSE 'http_' || status END AS outcome,
    count(*) AS n_responses,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY resource, load_ts) AS share_pct
FROM answers
GROUP BY resource, load_ts, outcome
