SELECT _row_id, _waters_id AS id, taken_at,
    count(*) OVER last_month AS n_window, exp(avg(ln(escherichia_coli_count)) OVER last_month) AS geomean
FROM raw_results WHERE escherichia_coli_count > 0
WINDOW last_month AS (
    PARTITION BY _waters_id ORDER BY epoch_us(taken_at) RANGE BETWEEN 720 * 3600000000 PRECEDING AND CURRENT ROW)
