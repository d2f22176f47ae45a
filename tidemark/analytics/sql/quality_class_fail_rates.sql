SELECT sample_year, quality_class_id AS prior_class_id, count(*) AS n_samples, count(DISTINCT f.id) AS n_locations,
    count(*) FILTER (is_bacteria_fail) AS n_fails, count(*) FILTER (is_bacteria_warning) AS n_warnings,
    100 * n_fails / n_samples AS fail_rate_pct, 100 * n_warnings / n_samples AS warning_rate_pct
FROM fact_water_samples AS f LEFT JOIN yearly_classes AS c ON c.id = f.id AND c.year = sample_year - 1
WHERE has_bacteria_data
GROUP BY sample_year, quality_class_id
