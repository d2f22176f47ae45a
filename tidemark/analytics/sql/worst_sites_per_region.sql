SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY n_fails / n_samples DESC, n_samples DESC, id))::INT AS site_rank,
    id, n_samples, n_fails, 100 * n_fails / n_samples AS fail_rate_pct, last_fail_at
FROM (
    SELECT region, id, count(DISTINCT _row_id) AS n_samples,
        count(DISTINCT _row_id) FILTER (is_bacteria_fail) AS n_fails,
        max(taken_at) FILTER (is_bacteria_fail) AS last_fail_at
    FROM site_samples WHERE has_bacteria_data AND region IS NOT NULL GROUP BY ALL)
WHERE n_samples >= 5 AND n_fails >= 1
QUALIFY site_rank <= 10
