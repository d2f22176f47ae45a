SELECT * REPLACE (upper(water_type[1]) || lower(water_type[2:]) AS water_type)
FROM mart_weekly_bacteria_metrics
WHERE NOT (confidence = 'low' AND n_samples < 5)
