SELECT CAST(date_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE rain > 0) AS wet_readings,
       CAST(round(sum(CAST(rain AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_rain,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM weather_readings
GROUP BY 1
