SELECT count(*) AS tickets_in_rain
FROM violations v
WHERE v.issue_date IS NOT NULL AND v.issue_time IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM weather_readings w
    WHERE CAST(w.date_time AS DATE) = v.issue_date
      AND hour(w.date_time) = floor(v.issue_time / 3600)
      AND w.rain > 0
  )
