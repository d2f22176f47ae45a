WITH judged AS (
    SELECT f._row_id, has_bacteria_data, has_algae_data,
        count(*) FILTER (sample_week BETWEEN effective_start_week AND effective_end_week) AS times,
        CASE WHEN times > 0 THEN 'counted'
            WHEN count(s.nuts2_name || s.water_type_status_code) > 0 THEN 'out_of_season'
            WHEN count(s.nuts2_name) > 0 THEN 'no_water_type'
            WHEN count(s.id) > 0 THEN 'no_region'
            ELSE 'no_current_site' END AS furthest
    FROM fact_water_samples AS f
    LEFT JOIN placed_sites AS s ON s.id = f.id
    LEFT JOIN season_bounds AS b USING (nuts2_name, water_type_status_code)
    GROUP BY f._row_id, has_bacteria_data, has_algae_data
)
SELECT mart, if(has_data, furthest, 'no_data') AS fate, count(*) AS n_samples,
    sum(if(has_data, times, 0))::BIGINT AS n_in_mart,
    100 * count(*) / (SELECT count(*) FROM raw_results) AS share_pct
FROM (
    SELECT *, 'bacteria' AS mart, has_bacteria_data AS has_data FROM judged
    UNION ALL
    SELECT *, 'bloom', has_algae_data FROM judged)
GROUP BY mart, fate
