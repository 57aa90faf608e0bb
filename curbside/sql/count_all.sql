SELECT count(*) AS n FROM weather_readings WHERE rain > 0
