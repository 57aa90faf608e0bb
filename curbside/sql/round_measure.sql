SELECT record_id,
       CAST(round(CAST(rain AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rain_2,
       CAST(round(CAST(temperature AS DECIMAL(38, 9)), 0) AS DOUBLE) AS temperature_0
FROM weather_readings
