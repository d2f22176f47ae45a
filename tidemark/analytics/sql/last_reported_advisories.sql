SELECT id, type_id, starts_at, max(ends_at) AS ends_at
FROM (SELECT * FROM listed_advisories QUALIFY load_ts = max(load_ts) OVER (PARTITION BY id, type_id, starts_at))
WHERE starts_at IS NOT NULL
GROUP BY ALL
