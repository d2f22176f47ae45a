SELECT
    id, name, water_type_id, water_type_status_code, is_eu_designated,
    latest.year AS classification_year,
    ['not_classified', 'excellent', 'good', 'satisfactory', 'poor', 'insufficient_data', 'new'][
        if(latest.quality_class_id BETWEEN 0 AND 6, latest.quality_class_id + 1, NULL)] AS quality_status_code,
    algae_bloom_risk, cyanobacteria_risk, municipality_raw, municipality, county, county_name, land,
    nuts1_name, nuts2_name, longitude, latitude, _load_id, _row_id
FROM placed_sites AS s
LEFT JOIN LATERAL (
    SELECT year, quality_class_id FROM raw_classifications
    WHERE _parent_id = s._row_id AND quality_class_id <> 7
    ORDER BY year DESC NULLS LAST, _list_idx LIMIT 1
) AS latest ON true
