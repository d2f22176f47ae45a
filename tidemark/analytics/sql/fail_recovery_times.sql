WITH tests AS (SELECT * FROM fact_water_samples WHERE has_bacteria_data),
visits AS (SELECT id, taken_at, count(*) FILTER (is_bacteria_fail) AS fails FROM tests GROUP BY ALL)
SELECT t._row_id, t.id, t.taken_at, again.taken_at AS resampled_at, clear.taken_at AS cleared_at,
    (epoch_us(resampled_at) - epoch_us(t.taken_at)) / 3.6e9 AS hours_to_resample,
    (epoch_us(cleared_at) - epoch_us(t.taken_at)) / 3.6e9 AS hours_to_clear
FROM tests AS t
ASOF LEFT JOIN visits AS again ON again.id = t.id AND again.taken_at > t.taken_at
ASOF LEFT JOIN (SELECT * FROM visits WHERE fails = 0) AS clear ON clear.id = t.id AND clear.taken_at > t.taken_at
WHERE is_bacteria_fail
