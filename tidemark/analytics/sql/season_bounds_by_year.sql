SELECT y.*,
    y.effective_start_week - pooled.effective_start_week AS start_shift,
    y.effective_end_week - pooled.effective_end_week AS end_shift
FROM yearly_season_bounds AS y JOIN season_bounds AS pooled USING (nuts2_name, water_type_status_code)
