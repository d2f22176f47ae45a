SELECT id, indicator, count(*) AS n_values, count(*) FILTER (prefix IN ('<', '>')) AS n_censored,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95
FROM bacteria_counts WHERE sample_year BETWEEN 2021 AND 2024
GROUP BY ALL
