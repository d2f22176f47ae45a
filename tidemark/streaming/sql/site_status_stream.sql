SELECT
    id, count(*) AS n_samples, max(taken_at) AS last_taken_at,
    max(taken_at) FILTER (has_algae_data) AS algae_at,
    first(algal_status_code ORDER BY taken_at DESC, is_bloom DESC) FILTER (has_algae_data) AS algae_status,
    max(taken_at) FILTER (has_bacteria_data) AS bacteria_at,
    first(CASE WHEN is_bacteria_fail THEN 'fail' WHEN is_bacteria_warning THEN 'warning' ELSE 'pass' END
          ORDER BY taken_at DESC, is_bacteria_fail IS TRUE DESC, is_bacteria_warning IS TRUE DESC)
        FILTER (has_bacteria_data) AS bacteria_status
FROM fact_water_samples GROUP BY id
