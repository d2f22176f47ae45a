WITH RECURSIVE links AS (SELECT * FROM site_distances WHERE distance_km <= 1),
regions(id, region, source_id, round_no) USING KEY (id) AS (
    SELECT id, min(nuts2_name), NULL::VARCHAR, 0 FROM placed_sites WHERE nuts2_name IS NOT NULL GROUP BY id
    UNION ALL
    SELECT links.id, region, other_id, round_no + 1
    FROM links JOIN regions ON regions.id = other_id
    WHERE links.id NOT IN (SELECT id FROM recurring.regions)
    QUALIFY row_number() OVER (PARTITION BY links.id ORDER BY round(distance_km, 9), other_id) = 1
)
SELECT * FROM (SELECT DISTINCT id FROM links) LEFT JOIN regions USING (id) WHERE round_no IS DISTINCT FROM 0
