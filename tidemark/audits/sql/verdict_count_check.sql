WITH readings AS (
    SELECT sample_year, 'ecoli' AS indicator, ecoli_status_code AS status_code, ecoli_count AS n,
        ifnull(ecoli_count_prefix, '') AS prefix, 1000 AS fail_limit
    FROM fact_water_samples
    UNION ALL
    SELECT sample_year, 'enterococci', enterococci_status_code, enterococci_count,
        ifnull(enterococci_count_prefix, ''), 300
    FROM fact_water_samples
), allowed AS (
    SELECT *,
        CASE status_code WHEN 'pass' THEN NULL WHEN 'warning' THEN 101 ELSE fail_limit + 1 END AS lowest,
        CASE status_code WHEN 'pass' THEN 100 WHEN 'warning' THEN fail_limit END AS highest
    FROM readings WHERE status_code <> 'no_data' AND n >= 0
)
SELECT sample_year, indicator, status_code, count(*) AS n_checked,
    count(*) FILTER (prefix <> '<' AND if(prefix = '>', n >= highest, n > highest)) AS n_too_mild,
    count(*) FILTER (prefix <> '>' AND if(prefix = '<', n <= lowest, n < lowest)) AS n_too_harsh
FROM allowed
GROUP BY ALL
