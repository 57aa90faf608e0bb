SELECT record_id, CASE WHEN rain > 0 THEN 'Rainy' ELSE 'Non-Rainy' END AS weather_condition FROM weather_readings
