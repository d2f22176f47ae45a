WITH newer_sites AS (SELECT * FROM refreshed_dimension), newer_fact AS (SELECT * FROM refreshed_fact)
SELECT * FROM (
    WITH placed_sites AS (SELECT * FROM newer_sites), fact_water_samples AS (SELECT * FROM newer_fact)
    SELECT * FROM season_bounds)
