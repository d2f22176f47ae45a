WITH RECURSIVE sightings AS (SELECT DISTINCT id, sample_date AS date FROM fact_water_samples WHERE is_bloom),
links AS (
    SELECT {date: a.date, id: a.id} AS sighting, {date: b.date, id: b.id} AS other
    FROM site_distances AS d JOIN sightings AS a ON a.id = d.id JOIN sightings AS b ON b.id = d.other_id
    WHERE distance_km <= 2 AND abs(a.date - b.date) <= 14
),
reachable AS (
    SELECT sighting, other FROM links
    UNION SELECT reachable.sighting, links.other FROM reachable JOIN links ON links.sighting = reachable.other
)
SELECT origin.id AS first_id, origin.date AS start_date, max(sighting.date) AS end_date,
    count(*) AS n_sightings, count(DISTINCT sighting.id) AS n_sites
FROM (SELECT sighting, min(other) AS origin FROM reachable GROUP BY sighting)
GROUP BY ALL
