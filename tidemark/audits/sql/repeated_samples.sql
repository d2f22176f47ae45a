SELECT
    _waters_id, taken_at, count(*) AS n_rows, count(DISTINCT _load_id) AS n_loads,
    count(DISTINCT row(
        algal_id, escherichia_coli_assess_id, escherichia_coli_count, escherichia_coli_prefix,
        intestinal_enterococci_assess_id, intestinal_enterococci_count, intestinal_enterococci_prefix, water_temp
    )) AS n_variants,
    count(DISTINCT (3 IN (escherichia_coli_assess_id, intestinal_enterococci_assess_id)) IS TRUE) = 2
        OR count(DISTINCT (algal_id = 3) IS TRUE) = 2 AS verdict_conflict
FROM raw_results
GROUP BY ALL HAVING count(*) > 1
