SELECT location, CAST(floor(issue_time / 3600) AS INTEGER) AS hour_of_day,
       count(*) AS tickets, count(*) FILTER (WHERE accident) AS accidents
FROM violations
WHERE issue_time IS NOT NULL
GROUP BY 1, 2
