WITH forecasts AS (
    SELECT DISTINCT _waters_id, load_ts, valid_at, TRY_CAST(water_temp AS DOUBLE) AS forecast
    FROM forecast_records WHERE forecast BETWEEN -2 AND 40
), readings AS (
    SELECT DISTINCT _waters_id, taken_at, TRY_CAST(water_temp AS DOUBLE) AS celsius
    FROM typed_results WHERE celsius BETWEEN -2 AND 40
), days AS (
    SELECT _waters_id, timezone('UTC', taken_at)::DATE AS date, avg(celsius) AS observed FROM readings GROUP BY ALL
)
SELECT (date - timezone('UTC', load_ts)::DATE)::INT AS lead_days, count(*) AS n_forecasts,
    avg(forecast) AS mean_forecast, avg(observed) AS mean_observed,
    avg(abs(forecast - observed)) AS mean_abs_error, sqrt(avg((forecast - observed) ^ 2)) AS rms_error
FROM forecasts JOIN days ON days._waters_id = forecasts._waters_id AND date = timezone('UTC', valid_at)::DATE
GROUP BY ALL
