-- Each response once, with whether it is good.
SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
FROM forecast_responses
