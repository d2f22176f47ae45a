SELECT id, name, municipality, county, nuts2_name AS region, water_type_status_code AS water_type, latitude, longitude
FROM placed_sites
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
