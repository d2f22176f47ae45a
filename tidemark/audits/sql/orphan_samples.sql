SELECT
    id, if(retired_at IS NULL, 'unknown', 'retired') AS reason, retired_at,
    count(*) AS n_samples, count(*) FILTER (is_bloom) AS n_blooms, count(*) FILTER (is_bacteria_fail) AS n_fails,
    min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at
FROM fact_water_samples
LEFT JOIN (SELECT _waters_id AS id, max(_valid_to) AS retired_at FROM raw_profiles GROUP BY ALL) USING (id)
WHERE id NOT IN (SELECT id FROM current_sites)
GROUP BY id, retired_at
