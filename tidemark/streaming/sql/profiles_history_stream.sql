WITH raw_profiles AS (SELECT * FROM main.raw_profiles WHERE false)
SELECT * FROM profiles_history_load
