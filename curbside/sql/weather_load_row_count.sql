SELECT count(*) AS total_records FROM weather_readings
