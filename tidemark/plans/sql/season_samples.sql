SELECT s.*, effective_start_week, effective_end_week
FROM site_samples AS s JOIN season_bounds AS b USING (nuts2_name, water_type_status_code)
WHERE sample_week >= effective_start_week AND sample_week <= effective_end_week
