SELECT * FROM forecast_records WHERE load_ts = (SELECT max(load_ts) FROM forecast_responses)
