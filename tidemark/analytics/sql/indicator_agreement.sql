SELECT water_type, ecoli_status_code, enterococci_status_code, count(*) AS n_samples,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY water_type) AS share_pct,
    any_value(has_bacteria_data) AS has_bacteria_data,
    any_value(is_bacteria_fail) AS is_bacteria_fail,
    any_value(is_bacteria_warning) AS is_bacteria_warning
FROM site_samples
GROUP BY water_type, ecoli_status_code, enterococci_status_code
