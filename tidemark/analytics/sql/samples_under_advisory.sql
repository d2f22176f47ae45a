SELECT a.*, count(f.id) AS n_samples,
    count(*) FILTER (is_bloom) AS n_blooms, count(*) FILTER (is_bacteria_fail) AS n_fails
FROM last_reported_advisories AS a
LEFT JOIN fact_water_samples AS f ON f.id = a.id AND starts_at <= taken_at AND taken_at < coalesce(ends_at, 'infinity')
GROUP BY ALL
