SELECT
    nuts2_name, water_type_status_code, sample_year,
    round_even(round(quantile_cont(sample_week, 0.1), 6), 0)::INT AS effective_start_week,
    1 + greatest(
        round_even(round(quantile_cont(sample_week, 0.9), 6), 0)::INT,
        max(if((is_bloom OR is_bacteria_fail) AND region IS NOT NULL AND water_type IS NOT NULL, sample_week, 0))
    ) AS effective_end_week,
    count(*) AS n_samples
FROM site_samples
WHERE has_algae_data OR has_bacteria_data
GROUP BY ALL
