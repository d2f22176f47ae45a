WITH tests AS (
    SELECT _row_id, id, taken_at, 'bacteria_fail' AS finding, 1 AS own_type, is_bacteria_fail IS TRUE AS found
    FROM fact_water_samples WHERE sample_year = 2025 AND has_bacteria_data
    UNION ALL
    SELECT _row_id, id, taken_at, 'bloom', 2, is_bloom FROM fact_water_samples WHERE sample_year = 2025 AND has_algae_data
),
clean AS (SELECT id, finding, taken_at AS cleared_at FROM tests GROUP BY ALL HAVING NOT bool_or(found)),
troubles AS (
    SELECT t.*, cleared_at FROM tests AS t
    ASOF LEFT JOIN clean AS c ON c.id = t.id AND c.finding = t.finding AND t.taken_at < c.cleared_at
    WHERE found
)
SELECT _row_id, f.id, taken_at, finding, cleared_at,
    min(if(starts_at < taken_at, taken_at, starts_at)) AS advised_at,
    (epoch_us(advised_at) - epoch_us(taken_at)) / 3.6e9 AS hours_to_advisory
FROM troubles AS f
LEFT JOIN last_reported_advisories AS a ON a.id = f.id AND type_id IN (own_type, 3)
    AND greatest(starts_at, taken_at) < least(ends_at, cleared_at, 'infinity')
GROUP BY _row_id, f.id, taken_at, finding, cleared_at
