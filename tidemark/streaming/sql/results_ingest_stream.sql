WITH raw_results AS (SELECT * FROM main.raw_results WHERE false)
SELECT * FROM results_incremental_load
