WITH states AS (
    SELECT id, count(*) FILTER (is_bloom OR is_bacteria_fail) > 0 AS unsafe
    FROM (
        SELECT * FROM fact_water_samples WHERE sample_year = 2025 AND (has_algae_data OR has_bacteria_data)
        QUALIFY taken_at = max(taken_at) OVER (PARTITION BY id))
    GROUP BY id
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 9), other_id))::INT AS choice,
    other_id AS safe_id, distance_km
FROM site_distances
WHERE distance_km <= 10
    AND id IN (SELECT id FROM states WHERE unsafe) AND other_id IN (SELECT id FROM states WHERE NOT unsafe)
QUALIFY choice <= 3
