WITH per_hour AS (
  SELECT date_trunc('hour', date_time) AS hour_start, count(*) AS readings
  FROM weather_readings GROUP BY 1
), span AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM per_hour
)
SELECT CAST(s.hour_start AS TIMESTAMP) AS hour_start, coalesce(p.readings, 0) AS readings
FROM span s LEFT JOIN per_hour p USING (hour_start)
WHERE coalesce(p.readings, 0) <> 1
