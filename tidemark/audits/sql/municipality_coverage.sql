SELECT
    count(*) AS total_locations,
    count(*) - count(municipality) AS orphaned_locations,
    printf('%.2f', 100 * count(municipality) / greatest(count(*), 1))::DOUBLE AS coverage_pct,
    count(*) = count(municipality) AS passed,
    'WARN' AS severity
FROM placed_sites
