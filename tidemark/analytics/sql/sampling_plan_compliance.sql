WITH seasons AS (
    SELECT DISTINCT id, y::INT AS sample_year, make_date(y, 6, 21) AS opens, make_date(y, 8, 20) AS closes
    FROM current_sites, range(2021, 2025) AS years(y) WHERE is_eu_designated
), tests AS (
    SELECT DISTINCT s.*, sample_date
    FROM seasons AS s
    LEFT JOIN fact_water_samples AS f ON f.id = s.id AND has_bacteria_data AND sample_date BETWEEN opens - 31 AND closes
), gaps AS (
    SELECT *, sample_date - lag(sample_date, 1, opens) OVER (PARTITION BY id, sample_year ORDER BY sample_date) AS gap
    FROM tests
)
SELECT id, sample_year,
    count(*) FILTER (sample_date < opens) > 0 AS tested_before_season,
    (count(*) FILTER (sample_date >= opens) + tested_before_season::INT)::INT AS n_sampling_days,
    greatest(max(gap) FILTER (sample_date >= opens), closes - coalesce(max(sample_date), opens))::INT
        AS longest_gap_days,
    tested_before_season AND n_sampling_days >= 4 AND longest_gap_days <= 31 AS compliant
FROM gaps
GROUP BY id, sample_year, opens, closes
