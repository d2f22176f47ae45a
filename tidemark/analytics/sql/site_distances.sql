-- The haversine distance between every two sites that may be 10 km apart or less, and from each to itself.
WITH positions AS (
    SELECT DISTINCT ON (id) id, radians(latitude) AS north, radians(longitude) AS east
    FROM site_map_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 ORDER BY latitude, longitude
)
SELECT a.id, b.id AS other_id, 2 * 6371 * asin(least(1, sqrt(
    sin((b.north - a.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2))) AS distance_km
FROM positions AS a JOIN positions AS b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002
