SELECT
    _waters_id AS id,
    taken_at,
    timezone('UTC', taken_at)::DATE AS sample_date,
    year(sample_date)::INT AS sample_year,
    month(sample_date)::INT AS sample_month,
    weekofyear(sample_date)::INT AS sample_week,
    if(r.algal_id BETWEEN 3 AND 5, r.algal_id, NULL)::INT AS algal_id,
    sightings[r.algal_id] AS algal_status_code,
    algal_status_code <> 'no_data' AS has_algae_data,
    algal_status_code = 'bloom' AS is_bloom,
    escherichia_coli_assess_id AS ecoli_assess_id,
    verdicts[escherichia_coli_assess_id] AS ecoli_status_code,
    escherichia_coli_count AS ecoli_count,
    escherichia_coli_prefix AS ecoli_count_prefix,
    ecoli_status_code <> 'no_data' AS has_ecoli_data,
    ecoli_status_code = 'fail' AS is_ecoli_fail,
    ecoli_status_code = 'warning' AS is_ecoli_warning,
    intestinal_enterococci_assess_id AS enterococci_assess_id,
    verdicts[intestinal_enterococci_assess_id] AS enterococci_status_code,
    intestinal_enterococci_count AS enterococci_count,
    intestinal_enterococci_prefix AS enterococci_count_prefix,
    enterococci_status_code <> 'no_data' AS has_enterococci_data,
    enterococci_status_code = 'fail' AS is_enterococci_fail,
    enterococci_status_code = 'warning' AS is_enterococci_warning,
    has_ecoli_data OR has_enterococci_data AS has_bacteria_data,
    is_ecoli_fail OR is_enterococci_fail AS is_bacteria_fail,
    if(is_bacteria_fail, false, is_ecoli_warning OR is_enterococci_warning) AS is_bacteria_warning,
    CASE WHEN regexp_full_match(r.water_temp, '(?i)\s*([+-]?([\d.]+(e[+-]?\d+)?|infinity)|nan)\s*')
        THEN TRY_CAST(r.water_temp AS DOUBLE) END AS water_temp,
    _load_id,
    _row_id
FROM (
    SELECT *,
        MAP {3::BIGINT: 'bloom', 4: 'no_bloom', 5: 'no_data'} AS sightings,
        MAP {0::BIGINT: 'no_data', 1: 'pass', 2: 'warning', 3: 'fail'} AS verdicts
    FROM raw_results) AS r
