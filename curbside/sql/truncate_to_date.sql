SELECT record_id, CAST(date_time AS DATE) AS reading_date FROM weather_readings
