SELECT s.*, m.municipality, m.county, m.county_name, m.land, m.nuts1_name, m.nuts2_name
FROM current_sites AS s
LEFT JOIN municipality_aliases ON source_name = municipality_raw
LEFT JOIN municipality_master AS m ON m.municipality = ifnull(canonical_name, municipality_raw)
