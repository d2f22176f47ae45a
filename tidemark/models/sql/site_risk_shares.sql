-- The points that are clustered. The segments themselves are not fixed.
SELECT id,
    count(*) FILTER (is_bloom) / count(*) FILTER (has_algae_data) AS bloom_share,
    count(*) FILTER (is_bacteria_warning) / count(*) FILTER (has_bacteria_data) AS warning_share,
    count(*) FILTER (is_bacteria_fail) / count(*) FILTER (has_bacteria_data) AS fail_share
FROM fact_water_samples GROUP BY id
HAVING count(*) FILTER (has_algae_data) >= 10 AND count(*) FILTER (has_bacteria_data) >= 10
