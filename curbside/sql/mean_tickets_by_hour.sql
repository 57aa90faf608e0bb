WITH timed AS (
  SELECT CAST(floor(issue_time / 3600) AS INTEGER) AS hour_of_day, issue_date
  FROM violations WHERE issue_date IS NOT NULL AND issue_time IS NOT NULL
)
SELECT hour_of_day, count(*) AS total_tickets,
       count(*) / (SELECT count(DISTINCT issue_date) FROM timed) AS avg_tickets_per_day
FROM timed
GROUP BY 1
ORDER BY 1
