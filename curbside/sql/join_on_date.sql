SELECT v.ticket_id, w.record_id, v.issue_date, w.rain
FROM violations v JOIN weather_readings w ON v.issue_date = CAST(w.date_time AS DATE)
