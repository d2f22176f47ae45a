WITH codes(lookup, id, status_code, status_label_sv, sort_order) AS (VALUES
    ('algal', 3, 'bloom', 'Blomning', 1),
    ('algal', 4, 'no_bloom', 'Ingen blomning', 2),
    ('algal', 5, 'no_data', 'Ingen uppgift', 3),
    ('assess', 1, 'pass', 'Tjänligt', 1),
    ('assess', 2, 'warning', 'Tjänligt med anmärkning', 2),
    ('assess', 3, 'fail', 'Otjänligt', 3),
    ('assess', 0, 'no_data', 'Uppgift saknas', 4),
    ('water_type', 1, 'sea', 'Hav', 1),
    ('water_type', 2, 'river', 'Vattendrag', 2),
    ('water_type', 3, 'lake', 'Sjö', 3),
    ('water_type', 4, 'delta', 'Delta', 4),
    ('quality_class', 1, 'excellent', 'Utmärkt kvalitet', 1),
    ('quality_class', 2, 'good', 'Bra kvalitet', 2),
    ('quality_class', 3, 'satisfactory', 'Tillfredställande kvalitet', 3),
    ('quality_class', 4, 'poor', 'Dålig kvalitet', 4),
    ('quality_class', 6, 'new', 'Ny badplats', 10),
    ('quality_class', 5, 'insufficient_data', 'Otillräckligt provtagen', 11),
    ('quality_class', 7, 'pending', 'Klassificering pågår', 12),
    ('quality_class', 0, 'not_classified', 'Ej klassificerad', 99)
), uses(lookup, id) AS (
    SELECT 'algal', algal_id FROM raw_results
    UNION ALL SELECT 'assess', escherichia_coli_assess_id FROM raw_results
    UNION ALL SELECT 'assess', intestinal_enterococci_assess_id FROM raw_results
    UNION ALL SELECT 'water_type', bathing_water__water_type_id FROM raw_profiles
    UNION ALL SELECT 'quality_class', quality_class_id FROM raw_classifications
)
SELECT *, (SELECT count(*) FROM uses WHERE uses.lookup = codes.lookup AND uses.id = codes.id) AS n_uses FROM codes
