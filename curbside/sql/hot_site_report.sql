SELECT location, CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month,
       count(*) AS tickets, count(*) FILTER (WHERE accident) AS accidents,
       CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE) AS fines
FROM violations
GROUP BY 1, 2, 3
