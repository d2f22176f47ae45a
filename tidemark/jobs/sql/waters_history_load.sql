WITH records AS (SELECT * FROM listing_records),
loads AS (
    SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous_load FROM checked_listing_responses
    WHERE load_ts NOT IN (SELECT load_ts FROM records WHERE id IS NULL)
    GROUP BY load_ts HAVING bool_and(good)
),
shown AS (
    SELECT id, name, advisories, list(DISTINCT load_ts) AS times FROM records JOIN loads USING (load_ts) GROUP BY ALL
)
SELECT id, name, len(advisories)::INT AS n_advisories, opening.load_ts AS _valid_from,
    (SELECT min(load_ts) FROM loads WHERE load_ts > opening.load_ts AND NOT list_contains(times, load_ts)) AS _valid_to
FROM shown JOIN loads AS opening
    ON list_contains(times, opening.load_ts) AND list_contains(times, previous_load) IS NOT TRUE
