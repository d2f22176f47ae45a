SELECT id, sample_year, 'ecoli' AS indicator, ecoli_count AS value, ecoli_count_prefix AS prefix
FROM fact_water_samples WHERE ecoli_count >= 0
UNION ALL
SELECT id, sample_year, 'enterococci', enterococci_count, enterococci_count_prefix
FROM fact_water_samples WHERE enterococci_count >= 0
