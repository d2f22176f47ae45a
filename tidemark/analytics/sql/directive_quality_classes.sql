WITH logs AS (
    SELECT id, log10(greatest(ecoli_count, 1)) AS ec, log10(greatest(enterococci_count, 1)) AS ie
    FROM fact_water_samples WHERE sample_year BETWEEN 2021 AND 2024 AND ecoli_count >= 0 AND enterococci_count >= 0
), measured AS (
    SELECT id, count(*) AS n_samples,
        10 ^ (avg(ec) + 1.282 * stddev(ec)) AS ecoli_p90, 10 ^ (avg(ec) + 1.65 * stddev(ec)) AS ecoli_p95,
        10 ^ (avg(ie) + 1.282 * stddev(ie)) AS enterococci_p90, 10 ^ (avg(ie) + 1.65 * stddev(ie)) AS enterococci_p95
    FROM logs GROUP BY id
), waters AS (
    SELECT id, bool_or(water_type_id IN (1, 4)) AS is_coastal FROM current_sites WHERE water_type_id > 0 GROUP BY id
)
SELECT waters.*, measured.* EXCLUDE (id),
    CASE WHEN n_samples < 16 THEN 'insufficient_data'
         WHEN ecoli_p95 < if(is_coastal, 250.5, 500.5) AND enterococci_p95 < if(is_coastal, 100.5, 200.5)
            THEN 'excellent'
         WHEN ecoli_p95 < if(is_coastal, 500.5, 1000.5) AND enterococci_p95 < if(is_coastal, 200.5, 400.5)
            THEN 'good'
         WHEN ecoli_p90 < if(is_coastal, 500.5, 900.5) AND enterococci_p90 < if(is_coastal, 185.5, 330.5)
            THEN 'satisfactory'
         ELSE 'poor' END AS computed_class,
    ['not_classified', 'excellent', 'good', 'satisfactory', 'poor', 'insufficient_data', 'new'][
        if(quality_class_id BETWEEN 0 AND 6, quality_class_id + 1, NULL)] AS official_class
FROM waters JOIN measured USING (id)
LEFT JOIN yearly_classes AS c ON c.id = waters.id AND c.year = 2024
