SELECT record_id, date_time, rain FROM weather_readings WHERE rain > 0
