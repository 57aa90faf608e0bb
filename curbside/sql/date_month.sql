SELECT record_id, CAST(month(date_time) AS INTEGER) AS month FROM weather_readings
