-- Each sample with every dimension row of its site.
SELECT f.*, s.* EXCLUDE (id, _load_id, _row_id), nuts2_name AS region, water_type_status_code AS water_type
FROM fact_water_samples AS f JOIN placed_sites AS s USING (id)
