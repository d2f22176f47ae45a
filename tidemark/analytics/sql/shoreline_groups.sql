WITH RECURSIVE links AS (SELECT id, other_id FROM site_distances WHERE distance_km <= 0.5),
reachable AS (
    SELECT id, other_id FROM links
    UNION SELECT reachable.id, links.other_id FROM reachable JOIN links ON links.id = reachable.other_id
)
SELECT id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
