-- The fact after the result loads. Appended rows have no lineage ids, whose values are not fixed.
WITH loaded AS (SELECT * FROM raw_results UNION ALL BY NAME SELECT * FROM results_incremental_load)
SELECT * FROM (WITH raw_results AS (SELECT * FROM loaded) SELECT * FROM fact_water_samples)
