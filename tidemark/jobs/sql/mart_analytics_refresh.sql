WITH stored_bounds AS (SELECT * FROM season_bounds), newer_fact AS (SELECT * FROM refreshed_fact)
SELECT * FROM (
    WITH season_bounds AS (SELECT * FROM stored_bounds), fact_water_samples AS (SELECT * FROM newer_fact)
    SELECT * FROM stacked_marts)
