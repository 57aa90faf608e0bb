SELECT CASE WHEN rain > 0 THEN 'Rainy' ELSE 'Non-Rainy' END AS label,
       CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS readings
FROM weather_readings GROUP BY 1, 2
