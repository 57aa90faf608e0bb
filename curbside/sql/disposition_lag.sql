SELECT disposition_type, CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month,
       count(*) AS tickets,
       count(datediff('day', issue_date, disposition_date)) AS disposed,
       avg(datediff('day', issue_date, disposition_date)) AS avg_lag_days,
       CAST(max(datediff('day', issue_date, disposition_date)) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE datediff('day', issue_date, disposition_date) < 0) AS before_issue
FROM violations
GROUP BY 1, 2, 3
