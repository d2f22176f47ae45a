WITH samples AS (SELECT *, sample_week AS week FROM season_samples WHERE has_algae_data OR has_bacteria_data),
calendar AS (
    SELECT region, water_type, sample_year,
        unnest(generate_series(effective_start_week, least(effective_end_week, 53)))::INT AS week
    FROM (SELECT DISTINCT region, water_type, sample_year, effective_start_week, effective_end_week FROM samples)
),
weeks AS (
    SELECT region, water_type, sample_year, week,
        count(*) FILTER (has_algae_data) AS algae_samples, count(*) FILTER (is_bloom) AS bloom_events,
        count(*) FILTER (has_bacteria_data) AS bacteria_samples, count(*) FILTER (is_bacteria_fail) AS bacteria_fails
    FROM calendar LEFT JOIN samples USING (region, water_type, sample_year, week) GROUP BY ALL
)
SELECT *,
    100 * sum(bloom_events) OVER near / nullif(sum(algae_samples) OVER near, 0) AS bloom_rate_pct,
    100 * sum(bacteria_fails) OVER near / nullif(sum(bacteria_samples) OVER near, 0) AS fail_rate_pct
FROM weeks
WINDOW near AS (PARTITION BY region, water_type, sample_year ORDER BY week RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
