SELECT a.*, name, municipality, nuts2_name AS region
FROM (
    SELECT _row_id, id, taken_at, 'bloom' AS alert FROM fact_water_samples WHERE is_bloom
    UNION ALL SELECT _row_id, id, taken_at, 'bacteria_fail' FROM fact_water_samples WHERE is_bacteria_fail) AS a
LEFT JOIN placed_sites USING (id)
