SELECT s.*, name, municipality, nuts2_name AS region
FROM (
    SELECT id, taken_at, count(*) FILTER (is_bloom) > 0 AS is_bloom,
        count(*) FILTER (is_bacteria_fail) > 0 AS is_bacteria_fail
    FROM (
        SELECT * FROM fact_water_samples
        WHERE sample_date BETWEEN '2025-01-01' AND '2025-07-13' AND (has_algae_data OR has_bacteria_data)
        QUALIFY taken_at = max(taken_at) OVER (PARTITION BY id))
    WHERE is_bloom OR is_bacteria_fail
    GROUP BY id, taken_at) AS s
JOIN placed_sites USING (id)
WHERE id NOT IN (
    SELECT id FROM last_reported_advisories
    WHERE starts_at < '2025-07-14 00:00:00+00' AND coalesce(ends_at, 'infinity') >= '2025-07-14 00:00:00+00')
