WITH sites AS (
    SELECT DISTINCT id FROM listing_records
    WHERE id IS NOT NULL AND load_ts = (SELECT max(load_ts) FROM listing_responses)
), requests AS (
    SELECT id, 'profiles' AS resource, 'bathing-waters/' || id || '/profiles/' AS request_path FROM sites
    UNION ALL SELECT id, 'results', 'bathing-waters/' || id || '/results/' FROM sites
    UNION ALL SELECT id, 'forecasts', 'forecasts/?bathingWaterId=' || id FROM sites
), tries AS (
    SELECT id AS _waters_id, resource, n::INT AS attempts, if(r.attempt IS NULL, 404, r.status) AS status, r.body
    FROM (SELECT *, unnest(range(1, 7)) AS n FROM requests) AS q
    LEFT JOIN service_replies AS r ON r.request_path = q.request_path AND r.attempt = n
)
SELECT * FROM tries
WHERE attempts = 6 OR status NOT IN (429, 500, 502, 503, 504)
QUALIFY attempts = min(attempts) OVER (PARTITION BY _waters_id, resource)
