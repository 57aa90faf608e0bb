SELECT CAST(floor(issue_time / 3600) AS INTEGER) AS hour_of_day, count(*) AS avg_tickets_per_hour
FROM violations
WHERE issue_time IS NOT NULL
GROUP BY 1
ORDER BY 1
