SELECT CAST(year(date_time) AS INTEGER) AS year,
       CAST(month(date_time) AS INTEGER) AS month,
       CAST(round(sum(CAST(rain AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_precipitation_mm
FROM weather_readings
GROUP BY 1, 2
ORDER BY 1, 2
